-- uses: datatype_quarantine, raw_cells
WITH counted AS (
    SELECT entity, column_name, CASE WHEN trim(value, ' ') != '' THEN value END AS filled, count(*) AS n
    FROM raw_cells
    GROUP BY ALL
), declared AS (
    SELECT replace(table_name, 'bronze_', '') AS entity, column_name
    FROM information_schema.columns
    WHERE starts_with(table_name, 'bronze_') AND column_name NOT IN ('source_file', 'landed_at')
), unreadable AS (
    SELECT entity, column_name, count(*) AS lost
    FROM (SELECT entity, unnest(bad_columns) AS column_name FROM datatype_quarantine)
    GROUP BY ALL
)
SELECT entity, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(max(n) FILTER (filled IS NULL), 0) AS blank_count,
       coalesce(max(lost), 0) AS unreadable_count,
       count(filled) AS distinct_count,
       max(length(filled))::INTEGER AS max_length,
       first(filled ORDER BY n DESC, filled) FILTER (filled IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (filled IS NOT NULL), 0) AS top_count
FROM declared
LEFT JOIN counted USING (entity, column_name)
LEFT JOIN unreadable USING (entity, column_name)
GROUP BY entity, column_name
