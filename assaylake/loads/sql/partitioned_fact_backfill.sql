-- uses: checked_transaction
WITH presence AS (
    SELECT date_trunc('month', transaction_date)::DATE AS month,
           landed_at < '2025-12-01' AS early,
           early AND NOT broken AND count(*) OVER (PARTITION BY transaction_id, early) = 1 AS in_before,
           validation_reason IS NULL AS in_after
    FROM checked_transaction
    WHERE NOT incomplete
)
SELECT month, count(*) FILTER (in_before) AS rows_before, count(*) FILTER (in_after) AS rows_after,
       count(*) FILTER (NOT in_before) AS rows_added, count(*) FILTER (NOT in_after) AS rows_withdrawn,
       bool_or(in_before != in_after) AS rewritten
FROM presence
WHERE in_before OR in_after
GROUP BY month
