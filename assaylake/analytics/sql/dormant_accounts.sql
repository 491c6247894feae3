-- uses: dim_account, fact_transaction
WITH activity AS (
    SELECT account_id, max(transaction_date) AS last_activity
    FROM fact_transaction
    WHERE status = 'COMPLETED'
    GROUP BY account_id
), idle AS (
    SELECT account_id, customer_id, currency, balance, last_activity,
           ((SELECT max(transaction_date) FROM fact_transaction) - coalesce(last_activity, opening_date))::INTEGER
               AS idle_days
    FROM dim_account
    LEFT JOIN activity USING (account_id)
    WHERE account_status = 'ACTIVE' AND EXISTS (FROM fact_transaction)
)
FROM idle
WHERE idle_days IS NULL OR idle_days >= 180
