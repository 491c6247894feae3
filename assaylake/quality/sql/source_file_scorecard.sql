-- uses: checked_rows
WITH spread AS (
    SELECT *, count(DISTINCT source_file) OVER (PARTITION BY entity, record_key, validation_reason) AS files
    FROM checked_rows
)
SELECT entity, source_file, min(landed_at) AS first_landed, count(*) AS source_count,
       count(*) FILTER (validation_reason = 'null') AS null_count,
       count(*) FILTER (validation_reason = 'duplicate') AS duplicate_count,
       count(*) FILTER (validation_reason = 'business_rule') AS business_rule_count,
       count(*) FILTER (validation_reason IS NULL) AS silver_count,
       count(*) FILTER (validation_reason = 'duplicate' AND files > 1) AS cross_file_duplicates,
       count(validation_reason) / count(*) AS reject_share
FROM spread
GROUP BY entity, source_file
