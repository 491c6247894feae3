-- uses: bronze_lines
SELECT file_name, cells['transaction_id'] AS transaction_id, cells['customer_id'] AS customer_id,
       cells['account_id'] AS account_id, cells['product_id'] AS product_id,
       cells['transaction_date'] AS transaction_date, cells['transaction_type'] AS transaction_type,
       cells['quantity'] AS quantity, cells['price'] AS price, cells['amount'] AS amount,
       cells['currency'] AS currency, cells['status'] AS status, cells['updated_at'] AS updated_at
FROM bronze_lines
WHERE entity = 'transaction' AND passes
