-- uses: judged_uploads
SELECT entity, file_name,
       list_filter(header, lambda c: NOT list_contains(declared, c)) AS unexpected_columns,
       passes,
       list_filter(header, lambda c: list_contains(declared, c)) != declared AS reordered
FROM judged_uploads
WHERE valid AND kept
