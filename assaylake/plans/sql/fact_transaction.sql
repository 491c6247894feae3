-- uses: checked_transaction
SELECT trim(transaction_id, ' ') AS transaction_id, trim(customer_id, ' ') AS customer_id,
       trim(account_id, ' ') AS account_id, trim(product_id, ' ') AS product_id, transaction_date,
       upper(trim(transaction_type, ' ')) AS transaction_type, quantity, price, amount,
       upper(trim(currency, ' ')) AS currency, status, updated_at
FROM checked_transaction
WHERE validation_reason IS NULL
