-- uses: judged_uploads
SELECT upload_id, object_key, first(upload_id) OVER w AS original_upload_id,
       if(destination = first(destination) OVER w, 'retry', 'copy') AS kind,
       (epoch_us(landed_at) - epoch_us(first(landed_at) OVER w)) // 1000000 AS seconds_later
FROM judged_uploads
WHERE valid
WINDOW w AS (PARTITION BY content ORDER BY landed_at, upload_id)
QUALIFY row_number() OVER w > 1
