-- uses: checked_rows
WITH delivered AS (
    SELECT landed_at::DATE AS batch_date, entity, count(DISTINCT source_file) AS files, count(*) AS n
    FROM checked_rows
    WHERE entity != 'product'
    GROUP BY ALL
), expected AS (
    SELECT day::DATE AS batch_date, unnest(['customer', 'account', 'transaction', 'portfolio']) AS entity
    FROM (SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY)) AS day FROM delivered)
)
SELECT batch_date, entity, coalesce(files, 0) AS file_count, coalesce(n, 0) AS row_count,
       (batch_date - max(batch_date) FILTER (n > 0) OVER (PARTITION BY entity ORDER BY batch_date))::INTEGER
           AS days_since_delivery,
       count(n) OVER (PARTITION BY batch_date) = 4 AS batch_complete
FROM expected
LEFT JOIN delivered USING (batch_date, entity)
