-- uses: checked_rows
WITH days AS (
    SELECT entity, landed_at::DATE AS landing_date, count(*) AS day_rows, count(*) FILTER (NOT sound) AS bad_rows
    FROM checked_rows
    GROUP BY ALL
)
SELECT *,
       coalesce(sum(day_rows) OVER recent, 0)::BIGINT AS baseline_rows,
       coalesce(sum(bad_rows) OVER recent, 0)::BIGINT AS baseline_bad,
       bad_rows / day_rows AS bad_share,
       bad_rows >= 5 AND baseline_rows > 0 AND bad_rows * baseline_rows > 2 * baseline_bad * day_rows AS alert
FROM days
WINDOW recent AS (PARTITION BY entity ORDER BY landing_date
                  RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
