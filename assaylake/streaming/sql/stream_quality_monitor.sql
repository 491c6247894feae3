-- uses: checked_transaction
SELECT landed_at::DATE AS landing_date, count(*) AS source_rows, count(*) FILTER (incomplete) AS null_rows,
       count(*) FILTER (broken AND NOT incomplete) AS rule_rows, count(*) FILTER (sound) AS sound_rows,
       count(*) FILTER (sound AND landed_at::DATE - transaction_date > 7) AS late_rows
FROM checked_transaction
GROUP BY landing_date
