-- uses: fact_transaction
SELECT *,
       date_trunc('month', transaction_date)::DATE AS month,
       TRY_CAST(amount::VARCHAR AS DECIMAL(18, 2)) AS money,
       TRY_CAST(price::VARCHAR AS DECIMAL(18, 2)) AS price_money
FROM fact_transaction
