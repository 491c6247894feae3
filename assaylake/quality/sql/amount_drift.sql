-- uses: facts_with_money
WITH sides AS (
    SELECT transaction_type, currency, month, money, true AS is_current FROM facts_with_money
    UNION ALL
    SELECT transaction_type, currency, (month + INTERVAL 1 MONTH)::DATE, money, false FROM facts_with_money
), shares AS (
    SELECT *,
           count(*) FILTER (is_current) OVER whole AS transactions,
           count(*) FILTER (NOT is_current) OVER whole AS previous_transactions,
           count(*) FILTER (is_current) OVER (whole ORDER BY money) AS current_below,
           count(*) FILTER (NOT is_current) OVER (whole ORDER BY money) AS previous_below
    FROM sides
    WHERE money IS NOT NULL AND transaction_type IS NOT NULL AND currency IS NOT NULL
    WINDOW whole AS (PARTITION BY transaction_type, currency, month)
)
SELECT transaction_type, currency, month, transactions, previous_transactions,
       max(abs(current_below / transactions - previous_below / previous_transactions)) AS distance
FROM shares
WHERE transactions > 0 AND previous_transactions > 0
GROUP BY ALL
