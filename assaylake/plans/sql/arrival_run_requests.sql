-- uses: message_records
SELECT message_id, record_index, bucket, object_key, starts_with(object_key, 'landing/') AS in_landing, deliveries
FROM message_records
WHERE bucket IS NOT NULL AND object_key IS NOT NULL
