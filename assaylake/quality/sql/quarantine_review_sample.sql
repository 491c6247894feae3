-- uses: checked_rows
WITH cases AS (
    SELECT entity, validation_reason, source_file, coalesce(record_key, '') AS record_key, count(*) AS case_rows
    FROM checked_rows
    WHERE validation_reason IS NOT NULL
    GROUP BY ALL
)
SELECT entity, validation_reason, source_file, record_key, sha256(source_file || '|' || record_key) AS ticket,
       case_rows, count(*) OVER stratum AS stratum_cases
FROM cases
WINDOW stratum AS (PARTITION BY entity, validation_reason)
QUALIFY row_number() OVER (stratum ORDER BY ticket, source_file) <= 25
