-- uses: facts_with_money, dim_customer
WITH yearly AS (
    SELECT state, currency, year(transaction_date)::INTEGER AS year, customer_id, customer_name, sum(money) AS amount
    FROM facts_with_money
    JOIN dim_customer USING (customer_id)
    WHERE status = 'COMPLETED' AND money IS NOT NULL
    GROUP BY ALL
)
SELECT state, currency, year, (row_number() OVER (peers ORDER BY amount DESC, customer_id))::INTEGER AS place,
       customer_id, customer_name, amount, amount / nullif(sum(amount) OVER peers, 0) AS share
FROM yearly
WINDOW peers AS (PARTITION BY state, currency, year)
QUALIFY place <= 10
