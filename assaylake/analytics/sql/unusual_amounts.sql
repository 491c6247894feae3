-- uses: facts_with_money
SELECT transaction_id, account_id, currency, transaction_date, money AS amount,
       count(*) OVER history AS history_count, avg(money) OVER history AS history_mean
FROM facts_with_money
WHERE status = 'COMPLETED' AND currency IS NOT NULL AND money IS NOT NULL
WINDOW history AS (PARTITION BY account_id, currency ORDER BY transaction_date
                   RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY history_count >= 5 AND money::DECIMAL(38, 2) * history_count > 10 * sum(money) OVER history
