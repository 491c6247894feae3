-- uses: checked_customer
SELECT customer_id, trim(customer_name, ' ') AS customer_name, lower(trim(email, ' ')) AS email,
       phone, city, state, country, created_date, updated_at
FROM checked_customer
WHERE validation_reason IS NULL
