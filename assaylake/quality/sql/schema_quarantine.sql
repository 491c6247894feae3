-- uses: bronze_lines
SELECT entity, file_name, line_number, len(header)::INTEGER AS expected_fields,
       len(fields)::INTEGER AS found_fields, line AS raw_line
FROM bronze_lines
WHERE len(fields) != len(header)
