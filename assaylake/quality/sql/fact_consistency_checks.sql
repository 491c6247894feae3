-- uses: facts_with_money, dim_account
SELECT transaction_id, account_id, transaction_date,
       list_filter([
           CASE WHEN f.customer_id != a.customer_id THEN 'not_owner' END,
           CASE WHEN f.currency != a.currency THEN 'currency' END,
           CASE WHEN transaction_date < opening_date THEN 'before_opening' END,
           CASE WHEN account_status = 'CLOSED' AND transaction_date > a.updated_at::DATE THEN 'after_closing' END,
           CASE WHEN abs(money - quantity * price_money::DECIMAL(28, 2)) > 0.01 THEN 'amount' END
       ], lambda issue: issue IS NOT NULL) AS issues
FROM facts_with_money f
LEFT JOIN dim_account a USING (account_id)
WHERE len(issues) > 0
