-- uses: checked_transaction
WITH rejected AS (
    SELECT *, trim(raw.transaction_date, ' ') AS date_text
    FROM checked_transaction
    WHERE validation_reason IS NOT NULL
), collapsed AS (
    SELECT transaction_id, customer_id, account_id, product_id,
           CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d{8}')
                THEN try_strptime(date_text, ['%Y-%m-%d', '%d/%m/%Y', '%Y%m%d'])::DATE END AS transaction_date,
           transaction_type, quantity, price, amount, currency, upper(trim(status, ' ')) AS status, updated_at,
           count(*) AS copies
    FROM rejected
    GROUP BY ALL
)
FROM collapsed
WHERE trim(transaction_id, ' ') != '' AND trim(customer_id, ' ') != '' AND trim(account_id, ' ') != ''
  AND trim(product_id, ' ') != '' AND transaction_date >= '0001-01-01' AND amount IS NOT NULL
  AND transaction_id NOT IN (SELECT transaction_id FROM checked_transaction WHERE validation_reason IS NULL)
QUALIFY count(*) OVER (PARTITION BY transaction_id) = 1
    AND NOT coalesce(quantity <= 0 OR price < 0 OR amount < 0
                     OR status NOT IN ('COMPLETED', 'PENDING', 'FAILED'), false)
