-- uses: dim_portfolio
SELECT valuation_date, currency, count(*) AS portfolios, count(DISTINCT customer_id) AS customers,
       sum(TRY_CAST(total_value::VARCHAR AS DECIMAL(18, 2))) AS total_value
FROM dim_portfolio
GROUP BY ALL
