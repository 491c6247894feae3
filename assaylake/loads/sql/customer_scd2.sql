-- uses: checked_customer
WITH versions AS (
    SELECT trim(customer_id, ' ') AS id, updated_at,
           struct_pack(customer_name := trim(customer_name, ' '), email := lower(trim(email, ' ')),
                       phone := phone, city := city, state := state, country := country) AS details
    FROM checked_customer
    WHERE sound AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, updated_at
        ORDER BY landed_at DESC, customer_id DESC, customer_name DESC, email DESC, phone DESC, city DESC,
                 state DESC, country DESC, created_date DESC) = 1
), openings AS (
    FROM versions
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY id ORDER BY updated_at)
)
SELECT id AS customer_id, (row_number() OVER w)::INTEGER AS version, details.*, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW w AS (PARTITION BY id ORDER BY updated_at)
