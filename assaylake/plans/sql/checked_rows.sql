-- The checked rows of all entities, with their typed values as one text.
-- uses: checked_customer, checked_account, checked_product, checked_transaction, checked_portfolio
SELECT 'customer' AS entity, customer_id AS record_key, source_file, landed_at, sound, validation_reason,
       to_json((customer_name, email, phone, city, state, country, created_date, updated_at)) AS typed_values
FROM checked_customer
UNION ALL
SELECT 'account', account_id, source_file, landed_at, sound, validation_reason,
       to_json((customer_id, account_type, account_status, opening_date, balance + 0, currency, updated_at))
FROM checked_account
UNION ALL
SELECT 'product', product_id, source_file, landed_at, sound, validation_reason,
       to_json((product_name, product_type, risk_category, interest_rate + 0, status, created_date))
FROM checked_product
UNION ALL
SELECT 'transaction', transaction_id, source_file, landed_at, sound, validation_reason,
       to_json((customer_id, account_id, product_id, transaction_date, transaction_type, quantity, price + 0,
                amount + 0, currency, status, updated_at))
FROM checked_transaction
UNION ALL
SELECT 'portfolio', portfolio_id, source_file, landed_at, sound, validation_reason,
       to_json((customer_id, account_id, portfolio_name, portfolio_type, total_value + 0, currency,
                valuation_date, updated_at))
FROM checked_portfolio
