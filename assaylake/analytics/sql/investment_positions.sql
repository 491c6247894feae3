-- uses: investment_trades, daily_price_bars
WITH holdings AS (
    SELECT account_id, product_id, currency, risk_category,
           sum(if(transaction_type = 'BUY', quantity, -quantity))::BIGINT AS net_units,
           sum(if(transaction_type = 'BUY', cost, -cost)) AS net_invested
    FROM investment_trades
    GROUP BY ALL
), prices AS (
    SELECT product_id, currency, max_by(close_price, transaction_date) AS last_price,
           max(transaction_date) AS price_date
    FROM daily_price_bars
    GROUP BY ALL
)
SELECT account_id, product_id, currency, risk_category, net_units, last_price, price_date,
       net_units * last_price::DECIMAL(38, 2) AS market_value, net_invested
FROM holdings
JOIN prices USING (product_id, currency)
WHERE net_units != 0
