-- uses: account_versions
WITH compared AS (
    SELECT *, lag(balance) OVER w AS old_balance, lag(account_status) OVER w AS old_status,
           list_filter([
               CASE WHEN customer_id IS DISTINCT FROM lag(customer_id) OVER w THEN 'customer_id' END,
               CASE WHEN account_type IS DISTINCT FROM lag(account_type) OVER w THEN 'account_type' END,
               CASE WHEN account_status IS DISTINCT FROM lag(account_status) OVER w THEN 'account_status' END,
               CASE WHEN opening_date IS DISTINCT FROM lag(opening_date) OVER w THEN 'opening_date' END,
               CASE WHEN balance IS DISTINCT FROM lag(balance) OVER w THEN 'balance' END,
               CASE WHEN currency IS DISTINCT FROM lag(currency) OVER w THEN 'currency' END
           ], lambda name: name IS NOT NULL) AS differing
    FROM account_versions
    WINDOW w AS (PARTITION BY account_id ORDER BY place)
)
SELECT account_id, (row_number() OVER (PARTITION BY account_id ORDER BY place))::INTEGER AS change_no,
       CASE WHEN place = 1 THEN 'insert'
            WHEN account_status = 'CLOSED' AND old_status IS DISTINCT FROM 'CLOSED' THEN 'close'
            ELSE 'update' END AS operation,
       if(place = 1, [], differing) AS changed_columns, updated_at, old_balance, balance AS new_balance
FROM compared
WHERE len(differing) > 0
