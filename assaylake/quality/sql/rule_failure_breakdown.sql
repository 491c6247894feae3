-- uses: checked_customer, checked_account, checked_product, checked_transaction, checked_portfolio
-- The outer joins give an empty table one absent row, so that its checks are listed with zeros.
WITH results AS (
    SELECT 'customer' AS entity, sound IS NOT NULL AS present, MAP {
        'customer_id null': coalesce(trim(customer_id, ' '), '') = '',
        'customer_name null': coalesce(trim(customer_name, ' '), '') = '',
        'email null': coalesce(trim(email, ' '), '') = '',
        'customer_id duplicate': validation_reason = 'duplicate'} AS checks
    FROM (VALUES (1)) LEFT JOIN checked_customer ON true
    UNION ALL
    SELECT 'account', sound IS NOT NULL, MAP {
        'account_id null': coalesce(trim(account_id, ' '), '') = '',
        'customer_id null': coalesce(trim(customer_id, ' '), '') = '',
        'account_type null': coalesce(trim(account_type, ' '), '') = '',
        'account_id duplicate': validation_reason = 'duplicate',
        'balance business_rule': balance < 0,
        'account_status business_rule': account_status NOT IN ('ACTIVE', 'INACTIVE', 'CLOSED')}
    FROM (VALUES (1)) LEFT JOIN checked_account ON true
    UNION ALL
    SELECT 'product', sound IS NOT NULL, MAP {
        'product_id null': coalesce(trim(product_id, ' '), '') = '',
        'product_name null': coalesce(trim(product_name, ' '), '') = '',
        'product_type null': coalesce(trim(product_type, ' '), '') = '',
        'product_id duplicate': validation_reason = 'duplicate',
        'interest_rate business_rule': interest_rate < 0,
        'status business_rule': status NOT IN ('ACTIVE', 'INACTIVE')}
    FROM (VALUES (1)) LEFT JOIN checked_product ON true
    UNION ALL
    SELECT 'transaction', sound IS NOT NULL, MAP {
        'transaction_id null': coalesce(trim(transaction_id, ' '), '') = '',
        'customer_id null': coalesce(trim(customer_id, ' '), '') = '',
        'account_id null': coalesce(trim(account_id, ' '), '') = '',
        'product_id null': coalesce(trim(product_id, ' '), '') = '',
        'transaction_date null': transaction_date IS NULL,
        'amount null': amount IS NULL,
        'transaction_id duplicate': validation_reason = 'duplicate',
        'quantity business_rule': quantity <= 0,
        'price business_rule': price < 0,
        'amount business_rule': amount < 0,
        'status business_rule': status NOT IN ('COMPLETED', 'PENDING', 'FAILED')}
    FROM (VALUES (1)) LEFT JOIN checked_transaction ON true
    UNION ALL
    SELECT 'portfolio', sound IS NOT NULL, MAP {
        'portfolio_id null': coalesce(trim(portfolio_id, ' '), '') = '',
        'customer_id null': coalesce(trim(customer_id, ' '), '') = '',
        'account_id null': coalesce(trim(account_id, ' '), '') = '',
        'valuation_date null': valuation_date IS NULL,
        'portfolio_id duplicate': validation_reason = 'duplicate',
        'total_value business_rule': total_value < 0}
    FROM (VALUES (1)) LEFT JOIN checked_portfolio ON true
), single AS (
    SELECT entity, unnest(map_keys(checks)) AS name, present AND unnest(map_values(checks)) AS failed,
           len(list_filter(map_values(checks), lambda fails: fails)) AS failures
    FROM results
)
SELECT entity, split_part(name, ' ', 1) AS column_name, split_part(name, ' ', 2) AS check_kind,
       count(*) FILTER (failed) AS failed_rows, count(*) FILTER (failed AND failures = 1) AS only_failure_rows
FROM single
GROUP BY ALL
