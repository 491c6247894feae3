-- uses: checked_rows
SELECT entity, record_key, count(*) AS row_count, count(DISTINCT typed_values) AS variants,
       count(DISTINCT source_file) AS file_count, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM checked_rows
WHERE validation_reason = 'duplicate'
GROUP BY ALL
