-- One output file per month holds for inputs of up to 128 MiB a month.
-- uses: judged_uploads, bronze_lines
SELECT entity, date_trunc('month', landed_at)::DATE AS month, count(*) AS input_files,
       sum(file_size)::BIGINT AS input_bytes, coalesce(sum(lines), 0)::BIGINT AS row_count,
       least(row_count, 1) AS output_files
FROM judged_uploads
LEFT JOIN (SELECT entity, file_name, count(*) AS lines FROM bronze_lines GROUP BY ALL) USING (entity, file_name)
WHERE kept AND passes
GROUP BY entity, month
