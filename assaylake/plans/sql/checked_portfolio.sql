-- Every portfolio row typed and checked, with its delivered text as the struct raw.
WITH typed AS (
    SELECT raw, * REPLACE (
        TRY_CAST(total_value AS DOUBLE) AS total_value,
        CASE WHEN regexp_full_match(valuation_date, '\d{4}-\d\d-\d\d') AND valuation_date > '0001'
             THEN TRY_CAST(valuation_date AS DATE) END AS valuation_date,
        CASE WHEN regexp_full_match(updated_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d') AND updated_at > '0001'
             THEN TRY_CAST(updated_at AS TIMESTAMP) END AS updated_at,
        make_timestamp(epoch_us(landed_at)) AS landed_at)
    FROM bronze_portfolio raw
), flagged AS (
    SELECT *,
           coalesce(trim(portfolio_id, ' '), '') = ''
               OR coalesce(trim(customer_id, ' '), '') = ''
               OR coalesce(trim(account_id, ' '), '') = ''
               OR valuation_date IS NULL AS incomplete,
           coalesce(total_value < 0, false) AS broken
    FROM typed
)
SELECT *,
       NOT incomplete AND NOT broken AS sound,
       CASE WHEN incomplete THEN 'null'
            WHEN count(*) OVER (PARTITION BY portfolio_id, incomplete) > 1 THEN 'duplicate'
            WHEN broken THEN 'business_rule' END AS validation_reason
FROM flagged
