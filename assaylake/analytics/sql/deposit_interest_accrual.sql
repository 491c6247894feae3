-- uses: facts_with_money, dim_product
WITH movements AS (
    SELECT account_id, product_id, currency, transaction_date AS day,
           CASE WHEN isfinite(interest_rate) THEN interest_rate END AS rate,
           sum(CASE transaction_type WHEN 'DEPOSIT' THEN money ELSE -money END) AS net
    FROM facts_with_money f
    JOIN dim_product USING (product_id)
    WHERE f.status = 'COMPLETED' AND transaction_type IN ('DEPOSIT', 'WITHDRAWAL') AND product_type = 'DEPOSIT'
      AND currency IS NOT NULL AND money IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT * EXCLUDE (opened),
           unnest(generate_series(opened, (SELECT last_day(max(day)) FROM movements), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT account_id, product_id, currency, rate, date_trunc('month', min(day)) AS opened
          FROM movements GROUP BY ALL)
), balances AS (
    SELECT days.*, coalesce(sum(net) OVER (PARTITION BY account_id, product_id, currency ORDER BY day), 0) AS balance
    FROM days
    LEFT JOIN movements USING (account_id, product_id, currency, day)
)
SELECT account_id, product_id, currency, date_trunc('month', day)::DATE AS month,
       arg_max(balance, day)::DECIMAL(38, 2) AS closing_balance,
       sum(balance)::DOUBLE / count(*) AS average_balance,
       sum(greatest(balance, 0))::DOUBLE * any_value(rate) / 36500 AS interest
FROM balances
GROUP BY ALL
