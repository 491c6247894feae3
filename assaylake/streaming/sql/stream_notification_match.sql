-- uses: message_records, judged_uploads
SELECT upload_id, u.object_key, landed_at, count(sent_at) AS notices, min(sent_at) AS first_notice_at,
       count(sent_at) = 0 AS missed
FROM judged_uploads u
LEFT JOIN message_records r
  ON r.object_key = u.object_key AND bucket IS NOT NULL
 AND sent_at BETWEEN landed_at AND landed_at + INTERVAL 15 MINUTE
GROUP BY upload_id, u.object_key, landed_at
