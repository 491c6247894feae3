-- uses: message_records
SELECT message_id, record_index,
       CASE WHEN NOT well_formed THEN 'malformed'
            WHEN record_index = -1 THEN 'no_records'
            WHEN bucket IS NULL OR r.object_key IS NULL THEN 'incomplete'
            WHEN starts_with(r.object_key, 'landing/') AND stored.object_key IS NULL THEN 'unknown_object'
       END AS reason,
       CASE WHEN reason = 'unknown_object' THEN r.object_key END AS object_key,
       deliveries
FROM message_records r
LEFT JOIN (SELECT DISTINCT object_key FROM landing_files) stored ON stored.object_key = r.object_key
WHERE reason IS NOT NULL
