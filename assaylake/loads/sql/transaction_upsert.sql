-- uses: checked_transaction
WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY trim(transaction_id, ' ')) AS versions
    FROM checked_transaction
    WHERE sound
    QUALIFY row_number() OVER (
        PARTITION BY trim(transaction_id, ' ')
        ORDER BY updated_at DESC, landed_at DESC, transaction_id DESC, customer_id DESC, account_id DESC,
                 product_id DESC, transaction_date DESC, transaction_type DESC, quantity DESC, price DESC,
                 amount DESC, currency DESC, status DESC) = 1
)
SELECT trim(transaction_id, ' ') AS transaction_id, trim(customer_id, ' ') AS customer_id,
       trim(account_id, ' ') AS account_id, trim(product_id, ' ') AS product_id, transaction_date,
       upper(trim(transaction_type, ' ')) AS transaction_type, quantity, price, amount,
       upper(trim(currency, ' ')) AS currency, status, updated_at, versions
FROM latest
