-- The sound valuations, cleaned, each with its place by valuation date and then version.
-- uses: checked_portfolio
SELECT trim(portfolio_id, ' ') AS id, valuation_date, upper(trim(portfolio_type, ' ')) AS kind,
       upper(trim(currency, ' ')) AS unit, TRY_CAST(total_value::VARCHAR AS DECIMAL(18, 2)) AS money,
       row_number() OVER (
           PARTITION BY id
           ORDER BY valuation_date, updated_at NULLS FIRST, landed_at, portfolio_id, customer_id, account_id,
                    portfolio_name NULLS FIRST, portfolio_type NULLS FIRST, total_value NULLS FIRST,
                    currency NULLS FIRST) AS place
FROM checked_portfolio
WHERE sound
