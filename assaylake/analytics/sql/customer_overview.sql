-- uses: dim_customer, dim_account, dim_portfolio, facts_with_money
WITH holdings AS (
    SELECT 'account' AS kind, customer_id, currency, TRY_CAST(balance::VARCHAR AS DECIMAL(18, 2)) AS money,
           NULL::DATE AS transaction_date
    FROM dim_account
    UNION ALL
    SELECT 'portfolio', customer_id, currency, TRY_CAST(total_value::VARCHAR AS DECIMAL(18, 2)), NULL
    FROM dim_portfolio
    UNION ALL
    SELECT 'fact', customer_id, currency, money, transaction_date
    FROM facts_with_money
    WHERE status = 'COMPLETED'
)
SELECT customer_id, currency, customer_name,
       count(*) FILTER (kind = 'account') AS accounts, sum(money) FILTER (kind = 'account') AS balance,
       count(*) FILTER (kind = 'portfolio') AS portfolios, sum(money) FILTER (kind = 'portfolio') AS portfolio_value,
       count(*) FILTER (kind = 'fact') AS transactions, sum(money) FILTER (kind = 'fact') AS amount,
       max(transaction_date) AS last_transaction_date
FROM dim_customer
LEFT JOIN holdings USING (customer_id)
GROUP BY ALL
