-- uses: checked_customer, dim_customer, stream_account_upsert
WITH departed AS (
    SELECT customer_id AS departed_id
    FROM stream_account_upsert
    GROUP BY ALL
    HAVING bool_and(account_status IS NOT DISTINCT FROM 'CLOSED')
), layers AS (
    SELECT 'bronze' AS layer, customer_id, customer_name, email, phone FROM checked_customer
    UNION ALL
    SELECT if(validation_reason IS NULL, 'silver', 'quarantine'), customer_id, customer_name, email, phone
    FROM checked_customer
    UNION ALL
    SELECT 'gold', customer_id, customer_name, email, phone FROM dim_customer
)
SELECT layer, customer_id,
       if(departed_id IS NOT NULL AND trim(customer_name, ' ') != '', 'erased', customer_name) AS customer_name,
       if(departed_id IS NOT NULL AND trim(email, ' ') != '', 'erased', email) AS email,
       if(departed_id IS NOT NULL AND trim(phone, ' ') != '', 'erased', phone) AS phone
FROM layers
LEFT JOIN departed ON departed_id = trim(customer_id, ' ')
