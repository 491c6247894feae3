-- Every product row typed and checked, with its delivered text as the struct raw.
WITH typed AS (
    SELECT raw, * REPLACE (
        TRY_CAST(interest_rate AS DOUBLE) AS interest_rate,
        CASE WHEN regexp_full_match(created_date, '\d{4}-\d\d-\d\d') AND created_date > '0001'
             THEN TRY_CAST(created_date AS DATE) END AS created_date,
        make_timestamp(epoch_us(landed_at)) AS landed_at)
    FROM bronze_product raw
), flagged AS (
    SELECT *,
           coalesce(trim(product_id, ' '), '') = ''
               OR coalesce(trim(product_name, ' '), '') = ''
               OR coalesce(trim(product_type, ' '), '') = '' AS incomplete,
           coalesce(interest_rate < 0 OR status NOT IN ('ACTIVE', 'INACTIVE'), false) AS broken
    FROM typed
)
SELECT *,
       NOT incomplete AND NOT broken AS sound,
       CASE WHEN incomplete THEN 'null'
            WHEN count(*) OVER (PARTITION BY product_id, incomplete) > 1 THEN 'duplicate'
            WHEN broken THEN 'business_rule' END AS validation_reason
FROM flagged
