-- uses: checked_transaction
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, updated_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM checked_transaction
    WHERE sound AND updated_at IS NOT NULL
)
SELECT trim(account_id, ' ') AS account_id, window_start, count(DISTINCT trim(transaction_id, ' ')) AS transactions,
       min(updated_at) AS first_seen, max(updated_at) AS last_seen
FROM windowed
GROUP BY ALL
HAVING transactions >= 5
