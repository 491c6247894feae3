-- Every account row typed and checked, with its delivered text as the struct raw.
WITH typed AS (
    SELECT raw, * REPLACE (
        CASE WHEN regexp_full_match(opening_date, '\d{4}-\d\d-\d\d') AND opening_date > '0001'
             THEN TRY_CAST(opening_date AS DATE) END AS opening_date,
        TRY_CAST(balance AS DOUBLE) AS balance,
        CASE WHEN regexp_full_match(updated_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d') AND updated_at > '0001'
             THEN TRY_CAST(updated_at AS TIMESTAMP) END AS updated_at,
        make_timestamp(epoch_us(landed_at)) AS landed_at)
    FROM bronze_account raw
), flagged AS (
    SELECT *,
           coalesce(trim(account_id, ' '), '') = ''
               OR coalesce(trim(customer_id, ' '), '') = ''
               OR coalesce(trim(account_type, ' '), '') = '' AS incomplete,
           coalesce(balance < 0 OR account_status NOT IN ('ACTIVE', 'INACTIVE', 'CLOSED'), false) AS broken
    FROM typed
)
SELECT *,
       NOT incomplete AND NOT broken AS sound,
       CASE WHEN incomplete THEN 'null'
            WHEN count(*) OVER (PARTITION BY account_id, incomplete) > 1 THEN 'duplicate'
            WHEN broken THEN 'business_rule' END AS validation_reason
FROM flagged
