-- uses: checked_portfolio
SELECT trim(portfolio_id, ' ') AS portfolio_id, trim(customer_id, ' ') AS customer_id,
       trim(account_id, ' ') AS account_id, trim(portfolio_name, ' ') AS portfolio_name,
       upper(trim(portfolio_type, ' ')) AS portfolio_type, total_value,
       upper(trim(currency, ' ')) AS currency, valuation_date, updated_at
FROM checked_portfolio p
WHERE validation_reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY trim(p.portfolio_id, ' ') ORDER BY length(p.portfolio_id), p.portfolio_id) = 1
