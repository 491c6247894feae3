-- uses: checked_product
SELECT trim(product_id, ' ') AS product_id, trim(product_name, ' ') AS product_name,
       upper(trim(product_type, ' ')) AS product_type, upper(trim(risk_category, ' ')) AS risk_category,
       interest_rate, status, created_date
FROM checked_product p
WHERE validation_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY trim(p.product_id, ' ') ORDER BY length(p.product_id), p.product_id) = 1
