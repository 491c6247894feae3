-- uses: checked_customer, checked_transaction
SELECT 'dim_customer' AS table_name, count(*) AS row_count, count(DISTINCT customer_id) AS distinct_keys,
       count(*) FILTER (customer_name != trim(customer_name, ' ') OR email != lower(trim(email, ' ')))
           AS changed_rows
FROM checked_customer
WHERE validation_reason IS NULL
UNION ALL
SELECT 'fact_transaction', count(*), count(DISTINCT trim(transaction_id, ' ')),
       count(*) FILTER (transaction_id != trim(transaction_id, ' ') OR customer_id != trim(customer_id, ' ')
           OR account_id != trim(account_id, ' ') OR product_id != trim(product_id, ' ')
           OR transaction_type != upper(trim(transaction_type, ' ')) OR currency != upper(trim(currency, ' ')))
FROM checked_transaction
WHERE validation_reason IS NULL
