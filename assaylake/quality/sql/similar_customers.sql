-- uses: dim_customer
WITH named AS (
    SELECT customer_id, email, lower(trim(city, ' ')) AS city, lower(customer_name) AS name
    FROM dim_customer
    WHERE trim(city, ' ') != '' AND length(lower(customer_name)) >= 6
), pairs AS (
    -- DuckDB counts edits in bytes, so each pair's wider characters are mapped to single bytes first.
    SELECT a, b,
           array_to_string(list_distinct(regexp_extract_all(a.name || b.name, '[^\x00-\x7f]')), '') AS wide,
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ' || array_to_string([chr(code::INTEGER) FOR code IN range(14, 32)], '') AS narrow
    FROM named a
    JOIN named b ON a.city = b.city AND a.customer_id < b.customer_id AND abs(length(a.name) - length(b.name)) <= 2
)
SELECT a.customer_id AS customer_id, b.customer_id AS other_customer_id,
       levenshtein(translate(a.name, wide, narrow), translate(b.name, wide, narrow))::INTEGER AS edits,
       a.email = b.email AS same_email
FROM pairs
WHERE edits <= 2
