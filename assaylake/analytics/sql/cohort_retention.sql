-- uses: facts_with_money
WITH visits AS (
    SELECT DISTINCT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM facts_with_money
    WHERE status = 'COMPLETED'
), cells AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(range(1 + date_diff('month', cohort_month, (SELECT max(month) FROM visits))))::INTEGER
               AS months_since
    FROM visits
    GROUP BY cohort_month
)
SELECT c.cohort_month, months_since, cohort_size, count(customer_id) AS active_customers,
       count(customer_id) / cohort_size AS retention
FROM cells c
LEFT JOIN visits v ON v.cohort_month = c.cohort_month AND date_diff('month', v.cohort_month, month) = months_since
GROUP BY c.cohort_month, months_since, cohort_size
