-- uses: arrival_run_requests, judged_uploads
WITH current_uploads AS (
    FROM judged_uploads
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC, upload_id DESC) = 1
)
SELECT object_key,
       CASE WHEN NOT in_landing THEN 'skipped'
            WHEN upload_id IS NULL THEN 'missing'
            WHEN valid THEN 'accepted'
            ELSE 'rejected' END AS outcome,
       upload_id, destination, count(*) AS notices
FROM arrival_run_requests
LEFT JOIN current_uploads USING (object_key)
GROUP BY ALL
