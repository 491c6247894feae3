-- uses: judged_uploads
SELECT landed_at::DATE AS run_date,
       strftime(max(landed_at), 'RUN-%Y%m%d-%H%M%S-%f') AS run_id,
       if(bool_or(valid AND NOT passes), 'FAILED', 'SUCCEEDED') AS status,
       count(*) FILTER (valid) AS files_accepted,
       count(*) FILTER (NOT valid) AS files_rejected,
       coalesce(sum(file_size) FILTER (valid), 0)::BIGINT AS bytes_accepted,
       coalesce(sum(record_count) FILTER (valid), 0)::BIGINT AS records_accepted
FROM judged_uploads
GROUP BY run_date
