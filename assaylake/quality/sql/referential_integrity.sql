-- uses: checked_account, checked_transaction, checked_portfolio, checked_rows
WITH links AS (
    SELECT 'account' AS entity, 'customer' AS parent, customer_id AS id
    FROM checked_account WHERE validation_reason IS NULL
    UNION ALL
    SELECT 'transaction', unnest(['customer', 'account', 'product']), unnest([customer_id, account_id, product_id])
    FROM checked_transaction WHERE validation_reason IS NULL
    UNION ALL
    SELECT 'portfolio', unnest(['customer', 'account']), unnest([customer_id, account_id])
    FROM checked_portfolio WHERE validation_reason IS NULL
), parents AS (
    SELECT entity AS parent, trim(record_key, ' ') AS id, bool_or(validation_reason IS NULL) AS in_silver
    FROM checked_rows
    GROUP BY ALL
)
SELECT entity, l.parent || '_id' AS column_name, trim(l.id, ' ') AS missing_id, count(*) AS child_rows,
       if(in_silver IS NULL, 'unknown', 'quarantined') AS cause
FROM links l
LEFT JOIN parents p ON p.parent = l.parent AND p.id = trim(l.id, ' ')
WHERE in_silver IS NOT TRUE
GROUP BY ALL
