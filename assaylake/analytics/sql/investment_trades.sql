-- uses: facts_with_money, dim_product
SELECT account_id, product_id, currency, risk_category, transaction_date, updated_at, transaction_id,
       transaction_type, quantity, price_money AS price, quantity * price_money::DECIMAL(28, 2) AS cost
FROM facts_with_money f
JOIN dim_product USING (product_id)
WHERE f.status = 'COMPLETED' AND transaction_type IN ('BUY', 'SELL') AND product_type = 'INVESTMENT'
  AND quantity IS NOT NULL AND currency IS NOT NULL AND price_money IS NOT NULL
