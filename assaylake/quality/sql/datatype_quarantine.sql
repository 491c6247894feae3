-- uses: checked_customer, checked_account, checked_product, checked_transaction, checked_portfolio
WITH cells AS (
    SELECT 'customer' AS entity, customer_id AS record_key, source_file,
           ['created_date', 'updated_at'] AS names, [raw.created_date, raw.updated_at] AS texts,
           [created_date IS NULL, updated_at IS NULL] AS lost
    FROM checked_customer
    UNION ALL
    SELECT 'account', account_id, source_file,
           ['opening_date', 'balance', 'updated_at'], [raw.opening_date, raw.balance, raw.updated_at],
           [opening_date IS NULL, balance IS NULL, updated_at IS NULL]
    FROM checked_account
    UNION ALL
    SELECT 'product', product_id, source_file,
           ['interest_rate', 'created_date'], [raw.interest_rate, raw.created_date],
           [interest_rate IS NULL, created_date IS NULL]
    FROM checked_product
    UNION ALL
    SELECT 'transaction', transaction_id, source_file,
           ['transaction_date', 'quantity', 'price', 'amount', 'updated_at'],
           [raw.transaction_date, raw.quantity, raw.price, raw.amount, raw.updated_at],
           [transaction_date IS NULL, quantity IS NULL, price IS NULL, amount IS NULL, updated_at IS NULL]
    FROM checked_transaction
    UNION ALL
    SELECT 'portfolio', portfolio_id, source_file,
           ['total_value', 'valuation_date', 'updated_at'], [raw.total_value, raw.valuation_date, raw.updated_at],
           [total_value IS NULL, valuation_date IS NULL, updated_at IS NULL]
    FROM checked_portfolio
)
SELECT entity, record_key, source_file,
       list_filter(names, lambda name, i: lost[i] AND trim(texts[i], ' ') != '') AS bad_columns,
       list_filter(texts, lambda text, i: lost[i] AND trim(text, ' ') != '') AS bad_values,
       list_has_any(bad_columns, ['transaction_date', 'amount', 'valuation_date']) AS hits_required
FROM cells
WHERE len(bad_columns) > 0
