-- uses: checked_transaction
WITH states AS (
    SELECT *, unnest(range(1 + (landed_at >= '2025-01-01')::INTEGER + (landed_at >= '2025-07-01')::INTEGER, 4)) AS run
    FROM checked_transaction
    WHERE NOT incomplete
), silver AS (
    SELECT run::INTEGER AS run, transaction_id, transaction_date, amount
    FROM states
    QUALIFY count(*) OVER (PARTITION BY run, transaction_id) = 1 AND NOT broken
)
SELECT run, transaction_id, 'added' AS action, transaction_date, amount
FROM silver s
WHERE NOT EXISTS (FROM silver earlier WHERE earlier.transaction_id = s.transaction_id AND earlier.run = s.run - 1)
UNION ALL
SELECT run + 1, transaction_id, 'withdrawn', transaction_date, amount
FROM silver s
WHERE run < 3
  AND NOT EXISTS (FROM silver later WHERE later.transaction_id = s.transaction_id AND later.run = s.run + 1)
