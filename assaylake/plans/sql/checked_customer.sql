-- Every customer row typed and checked, with its delivered text as the struct raw.
WITH typed AS (
    SELECT raw, * REPLACE (
        CASE WHEN regexp_full_match(created_date, '\d{4}-\d\d-\d\d') AND created_date > '0001'
             THEN TRY_CAST(created_date AS DATE) END AS created_date,
        CASE WHEN regexp_full_match(updated_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d') AND updated_at > '0001'
             THEN TRY_CAST(updated_at AS TIMESTAMP) END AS updated_at,
        make_timestamp(epoch_us(landed_at)) AS landed_at)
    FROM bronze_customer raw
), flagged AS (
    SELECT *,
           coalesce(trim(customer_id, ' '), '') = ''
               OR coalesce(trim(customer_name, ' '), '') = ''
               OR coalesce(trim(email, ' '), '') = '' AS incomplete,
           false AS broken
    FROM typed
)
SELECT *,
       NOT incomplete AND NOT broken AS sound,
       CASE WHEN incomplete THEN 'null'
            WHEN count(*) OVER (PARTITION BY customer_id, incomplete) > 1 THEN 'duplicate'
            WHEN broken THEN 'business_rule' END AS validation_reason
FROM flagged
