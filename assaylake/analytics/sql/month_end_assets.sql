-- uses: portfolio_valuations
WITH valued AS (
    SELECT *, date_trunc('month', valuation_date) AS month FROM portfolio_valuations WHERE money IS NOT NULL
), standing AS (
    FROM (SELECT *, unnest(generate_series(month, (SELECT max(month) FROM valued), INTERVAL 1 MONTH)) AS reported
          FROM valued)
    QUALIFY place = max(place) OVER (PARTITION BY id, reported)
)
SELECT last_day(reported) AS month_end, kind AS portfolio_type, unit AS currency, count(*) AS portfolios,
       sum(money) AS total_value, count(*) FILTER (month < reported) AS carried_forward
FROM standing
GROUP BY ALL
