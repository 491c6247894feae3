-- uses: checked_customer
WITH RECURSIVE people AS (
    SELECT trim(customer_id, ' ') AS id, lower(trim(email, ' ')) AS email,
           regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM checked_customer
    WHERE sound
), contacts AS (
    SELECT id, email AS contact FROM people WHERE contains(email, '@') AND NOT ends_with(email, '.invalid')
    UNION
    SELECT id, digits FROM people WHERE length(digits) >= 7 AND trim(digits, digits[1]) != ''
), reached (id, other) AS (
    SELECT id, id FROM people
    UNION
    SELECT reached.id, b.id
    FROM reached
    JOIN contacts a ON a.id = reached.other
    JOIN contacts b ON b.contact = a.contact
)
SELECT id AS customer_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY id
