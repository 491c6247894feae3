-- uses: portfolio_valuations
WITH daily AS (
    FROM portfolio_valuations
    WHERE money > 0
    QUALIFY place = max(place) OVER (PARTITION BY id, valuation_date)
), peaks AS (
    SELECT *, max(money) OVER (PARTITION BY id, unit ORDER BY place) AS peak FROM daily
)
SELECT id AS portfolio_id, unit AS currency, count(*) AS valuations, min(valuation_date) AS first_date,
       max(valuation_date) AS last_date, min_by(money, place) AS first_value, max_by(money, place) AS last_value,
       last_value / first_value AS growth_factor, max((peak - money) / peak) AS max_drawdown
FROM peaks
GROUP BY id, unit
HAVING count(*) > 1
