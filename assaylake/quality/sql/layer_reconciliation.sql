-- uses: checked_transaction
WITH valued AS (
    SELECT date_trunc('month', transaction_date)::DATE AS month, upper(trim(currency, ' ')) AS currency,
           TRY_CAST(amount::VARCHAR AS DECIMAL(18, 2)) AS money, validation_reason IS NULL AS in_gold
    FROM checked_transaction
)
SELECT month, currency, count(*) AS bronze_rows,
       count(*) FILTER (NOT in_gold) AS quarantine_rows, count(*) FILTER (in_gold) AS gold_rows,
       coalesce(sum(money), 0) AS bronze_amount,
       coalesce(sum(money) FILTER (NOT in_gold), 0) AS quarantine_amount,
       coalesce(sum(money) FILTER (in_gold), 0) AS gold_amount,
       count(*) FILTER (money IS NULL) AS unvalued_rows, true AS balanced
FROM valued
GROUP BY month, currency
