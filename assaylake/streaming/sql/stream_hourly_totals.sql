-- uses: checked_transaction
WITH distinct_events AS (
    SELECT DISTINCT trim(transaction_id, ' '), updated_at, upper(trim(currency, ' ')) AS currency,
           TRY_CAST(amount::VARCHAR AS DECIMAL(18, 2)) AS money
    FROM checked_transaction
    WHERE sound AND status = 'COMPLETED' AND updated_at IS NOT NULL
)
SELECT date_trunc('hour', updated_at) AS window_start, currency, count(*) AS transactions, sum(money) AS amount,
       max(money) AS largest_amount
FROM distinct_events
GROUP BY ALL
