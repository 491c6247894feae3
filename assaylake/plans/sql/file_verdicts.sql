-- uses: judged_uploads
SELECT upload_id, entity, valid, errors, file_size, record_count, list_sort(list_distinct(header)) AS columns
FROM judged_uploads
