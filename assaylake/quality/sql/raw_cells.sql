-- One row per value of every bronze table, nulls included.
SELECT 'customer' AS entity, column_name, value, landed_at
FROM bronze_customer UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (source_file, landed_at)))
UNION ALL
SELECT 'account', column_name, value, landed_at
FROM bronze_account UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (source_file, landed_at)))
UNION ALL
SELECT 'product', column_name, value, landed_at
FROM bronze_product UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (source_file, landed_at)))
UNION ALL
SELECT 'transaction', column_name, value, landed_at
FROM bronze_transaction UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (source_file, landed_at)))
UNION ALL
SELECT 'portfolio', column_name, value, landed_at
FROM bronze_portfolio UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (source_file, landed_at)))
