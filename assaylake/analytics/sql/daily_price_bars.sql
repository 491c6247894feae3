-- uses: investment_trades
SELECT product_id, currency, transaction_date,
       first(price ORDER BY updated_at NULLS FIRST, transaction_id, price) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY updated_at NULLS FIRST, transaction_id, price) AS close_price,
       count(*) AS trades, sum(quantity)::BIGINT AS units, sum(cost) / sum(quantity) AS average_price
FROM investment_trades
GROUP BY product_id, currency, transaction_date
