-- uses: checked_transaction
WITH versions AS (
    SELECT trim(transaction_id, ' ') AS id, status, updated_at,
           min(updated_at) FILTER (status = 'PENDING') OVER (PARTITION BY id) AS started
    FROM checked_transaction
    WHERE sound AND updated_at IS NOT NULL
), settled AS (
    SELECT id, started,
           first(status ORDER BY updated_at, status) FILTER (status != 'PENDING') AS outcome,
           date_diff('second', started, min(updated_at) FILTER (status != 'PENDING')) AS seconds
    FROM versions
    WHERE updated_at >= started
    GROUP BY id, started
)
SELECT date_trunc('month', started)::DATE AS month, count(*) AS pending_count,
       count(*) FILTER (outcome = 'COMPLETED') AS completed_count, count(*) FILTER (outcome = 'FAILED') AS failed_count,
       count(*) FILTER (outcome IS NULL) AS open_count, median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM settled
GROUP BY month
