-- uses: checked_transaction
WITH stamped AS (
    SELECT landed_at::DATE AS load_date, CASE WHEN updated_at <= landed_at THEN updated_at END AS stamp
    FROM checked_transaction
), marked AS (
    SELECT *,
           max(stamp) OVER (ORDER BY load_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
               AS high_mark,
           date_diff('second', stamp, high_mark) AS lag
    FROM stamped
)
SELECT load_date, high_mark, count(*) AS source_rows,
       count(stamp) FILTER (coalesce(lag, 0) <= 72 * 3600) AS loaded_rows,
       count(*) FILTER (lag > 72 * 3600) AS late_rows,
       count(*) FILTER (stamp IS NULL) AS unstamped_rows,
       max(lag) FILTER (lag > 72 * 3600) AS worst_lag_seconds
FROM marked
GROUP BY ALL
