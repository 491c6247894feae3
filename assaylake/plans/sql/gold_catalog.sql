-- uses: dim_customer, dim_account, dim_product, dim_portfolio, dim_date, fact_transaction, daily_portfolio_summary
WITH tables AS (
    SELECT 'dim_customer' AS table_name, count(*) AS row_count, [UNPACK(count(COLUMNS(*)))] AS filled,
           (SELECT list(d) FROM (DESCRIBE FROM dim_customer) d) AS columns
    FROM dim_customer
    UNION ALL
    SELECT 'dim_account', count(*), [UNPACK(count(COLUMNS(*)))],
           (SELECT list(d) FROM (DESCRIBE FROM dim_account) d)
    FROM dim_account
    UNION ALL
    SELECT 'dim_product', count(*), [UNPACK(count(COLUMNS(*)))],
           (SELECT list(d) FROM (DESCRIBE FROM dim_product) d)
    FROM dim_product
    UNION ALL
    SELECT 'dim_portfolio', count(*), [UNPACK(count(COLUMNS(*)))],
           (SELECT list(d) FROM (DESCRIBE FROM dim_portfolio) d)
    FROM dim_portfolio
    UNION ALL
    SELECT 'dim_date', count(*), [UNPACK(count(COLUMNS(*)))],
           (SELECT list(d) FROM (DESCRIBE FROM dim_date) d)
    FROM dim_date
    UNION ALL
    SELECT 'fact_transaction', count(*), [UNPACK(count(COLUMNS(*)))],
           (SELECT list(d) FROM (DESCRIBE FROM fact_transaction) d)
    FROM fact_transaction
    UNION ALL
    SELECT 'daily_portfolio_summary', count(*), [UNPACK(count(COLUMNS(*)))],
           (SELECT list(d) FROM (DESCRIBE FROM daily_portfolio_summary) d)
    FROM daily_portfolio_summary
)
SELECT table_name, columns[ordinal].column_name AS column_name, ordinal,
       replace(replace(lower(columns[ordinal].column_type), 'varchar', 'string'), 'integer', 'int') AS data_type,
       row_count, row_count - filled[ordinal] AS null_count
FROM (SELECT *, generate_subscripts(columns, 1)::INTEGER AS ordinal FROM tables)
