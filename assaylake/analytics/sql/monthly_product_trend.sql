-- uses: facts_with_money, dim_product
WITH monthly AS (
    SELECT product_id, currency, month, product_type, count(*) AS transactions, sum(money) AS amount
    FROM facts_with_money f
    LEFT JOIN dim_product USING (product_id)
    WHERE f.status = 'COMPLETED' AND money IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       sum(amount) OVER (PARTITION BY product_id, currency ORDER BY month
                         RANGE BETWEEN INTERVAL 1 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING) AS previous_amount,
       sum(amount) OVER (PARTITION BY product_id, currency, year(month) ORDER BY month) AS year_to_date,
       amount / nullif(sum(amount) OVER (PARTITION BY product_type, currency, month), 0) AS type_share
FROM monthly
