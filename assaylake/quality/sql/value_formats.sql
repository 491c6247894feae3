-- uses: datatype_quarantine, raw_cells
WITH unreadable AS (
    SELECT DISTINCT entity, unnest(bad_columns) AS column_name, unnest(bad_values) AS value, true AS is_unreadable
    FROM datatype_quarantine
), cells AS (
    SELECT *,
           CASE WHEN column_name IN ('balance', 'interest_rate', 'quantity', 'price', 'amount', 'total_value')
                THEN regexp_replace(value, '[0-9]+', '9', 'g')
                WHEN column_name IN (entity || '_id', 'updated_at') OR ends_with(column_name, '_date')
                THEN regexp_replace(value, '[0-9]', '9', 'g') END AS masked
    FROM raw_cells
    LEFT JOIN unreadable USING (entity, column_name, value)
)
SELECT entity, column_name, regexp_replace(masked, '\pL+', 'A', 'g') AS format,
       count(*) AS row_count, count(is_unreadable) AS unreadable_count,
       make_timestamp(epoch_us(min(landed_at))) AS first_landed,
       make_timestamp(epoch_us(max(landed_at))) AS last_landed
FROM cells
WHERE trim(masked, ' ') != ''
GROUP BY ALL
