-- The sound account rows, cleaned, each with its place in its account's version order.
-- uses: checked_account
WITH placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY trim(account_id, ' ')
        ORDER BY updated_at NULLS FIRST, landed_at, account_id, customer_id, account_type,
                 account_status NULLS FIRST, opening_date NULLS FIRST, balance NULLS FIRST,
                 currency NULLS FIRST) AS place
    FROM checked_account
    WHERE sound
)
SELECT trim(account_id, ' ') AS account_id, trim(customer_id, ' ') AS customer_id,
       upper(trim(account_type, ' ')) AS account_type, account_status, opening_date, balance,
       upper(trim(currency, ' ')) AS currency, updated_at, place
FROM placed
