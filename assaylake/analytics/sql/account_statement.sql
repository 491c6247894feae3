-- uses: facts_with_money
WITH movements AS (
    SELECT *, CASE WHEN transaction_type IN ('DEPOSIT', 'SELL') THEN money
                   WHEN transaction_type IN ('BUY', 'WITHDRAWAL', 'PAYMENT', 'REPAYMENT') THEN -money
              END AS signed_amount
    FROM facts_with_money
    WHERE status = 'COMPLETED'
)
SELECT account_id, currency, row_number() OVER w AS line_no, transaction_id, transaction_date, signed_amount,
       sum(signed_amount) OVER w AS running_net
FROM movements
WHERE signed_amount IS NOT NULL
WINDOW w AS (PARTITION BY account_id, currency
             ORDER BY transaction_date, updated_at NULLS FIRST, transaction_id, signed_amount
             ROWS UNBOUNDED PRECEDING)
