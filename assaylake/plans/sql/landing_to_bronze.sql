-- uses: judged_uploads
SELECT upload_id, object_key, entity, valid, destination, kept
FROM judged_uploads
