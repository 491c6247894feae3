-- uses: fact_transaction, customer_scd2
SELECT transaction_id, f.customer_id, transaction_date, amount, version AS customer_version, city, state,
       NOT is_current AS changed_since
FROM fact_transaction f
ASOF LEFT JOIN customer_scd2 h ON h.customer_id = f.customer_id AND transaction_date + INTERVAL 1 DAY > valid_from
