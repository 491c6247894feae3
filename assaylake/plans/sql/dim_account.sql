-- uses: checked_account
SELECT trim(account_id, ' ') AS account_id, trim(customer_id, ' ') AS customer_id,
       upper(trim(account_type, ' ')) AS account_type, account_status, opening_date, balance,
       upper(trim(currency, ' ')) AS currency, updated_at
FROM checked_account a
WHERE validation_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY trim(a.account_id, ' ') ORDER BY length(a.account_id), a.account_id) = 1
