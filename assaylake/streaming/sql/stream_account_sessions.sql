-- uses: checked_transaction
WITH gaps AS (
    SELECT trim(account_id, ' ') AS id, updated_at, status,
           updated_at > lag(updated_at) OVER (PARTITION BY id ORDER BY updated_at) + INTERVAL 30 MINUTE AS opens
    FROM checked_transaction
    WHERE sound AND updated_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY updated_at) AS session FROM gaps
)
SELECT id AS account_id, min(updated_at) AS session_start, max(updated_at) AS session_end, count(*) AS row_count,
       count(*) FILTER (status = 'FAILED') AS failed_count
FROM numbered
GROUP BY id, session
