-- Every transaction row typed and checked, with its delivered text as the struct raw.
WITH typed AS (
    SELECT raw, * REPLACE (
        CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d\d-\d\d') AND transaction_date > '0001'
             THEN TRY_CAST(transaction_date AS DATE) END AS transaction_date,
        TRY_CAST(regexp_extract(quantity, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER) AS quantity,
        TRY_CAST(price AS DOUBLE) AS price,
        TRY_CAST(amount AS DOUBLE) AS amount,
        CASE WHEN regexp_full_match(updated_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d') AND updated_at > '0001'
             THEN TRY_CAST(updated_at AS TIMESTAMP) END AS updated_at,
        make_timestamp(epoch_us(landed_at)) AS landed_at)
    FROM bronze_transaction raw
), flagged AS (
    SELECT *,
           coalesce(trim(transaction_id, ' '), '') = ''
               OR coalesce(trim(customer_id, ' '), '') = ''
               OR coalesce(trim(account_id, ' '), '') = ''
               OR coalesce(trim(product_id, ' '), '') = ''
               OR transaction_date IS NULL
               OR amount IS NULL AS incomplete,
           coalesce(quantity <= 0 OR price < 0 OR amount < 0
                    OR status NOT IN ('COMPLETED', 'PENDING', 'FAILED'), false) AS broken
    FROM typed
)
SELECT *,
       NOT incomplete AND NOT broken AS sound,
       CASE WHEN incomplete THEN 'null'
            WHEN count(*) OVER (PARTITION BY transaction_id, incomplete) > 1 THEN 'duplicate'
            WHEN broken THEN 'business_rule' END AS validation_reason
FROM flagged
