-- uses: checked_customer, checked_account, checked_transaction, checked_portfolio
WITH stamps AS (
    SELECT 'customer' AS entity, updated_at, landed_at FROM checked_customer
    UNION ALL
    SELECT 'account', updated_at, landed_at FROM checked_account
    UNION ALL
    SELECT 'transaction', updated_at, landed_at FROM checked_transaction
    UNION ALL
    SELECT 'portfolio', updated_at, landed_at FROM checked_portfolio
), delays AS (
    SELECT entity, date_trunc('month', landed_at)::DATE AS month,
           CASE WHEN updated_at <= landed_at
                THEN ceil((epoch_us(landed_at) - epoch_us(updated_at)) / 3600000000)::BIGINT END AS hours
    FROM stamps
)
SELECT entity, month, count(hours) AS row_count, quantile_disc(hours, 0.5) AS p50_hours,
       quantile_disc(hours, 0.95) AS p95_hours, quantile_disc(hours, 0.99) AS p99_hours, max(hours) AS max_hours,
       count(*) - count(hours) AS unstamped_rows
FROM delays
GROUP BY ALL
