-- Bought units and matched sold units are each laid end to end; a sale uses the purchases that it overlaps.
-- uses: investment_trades
WITH running AS (
    SELECT *, row_number() OVER w AS place,
           sum(if(transaction_type = 'BUY', quantity, 0)) OVER w AS bought,
           sum(if(transaction_type = 'SELL', quantity, 0)) OVER w AS sold
    FROM investment_trades
    WINDOW w AS (PARTITION BY account_id, product_id, currency
                 ORDER BY transaction_date, updated_at NULLS FIRST, transaction_id, transaction_type, price, quantity
                 ROWS UNBOUNDED PRECEDING)
), used AS (
    SELECT *, sold - greatest(max(sold - bought) OVER w, 0) AS used_after
    FROM running
    WINDOW w AS (PARTITION BY account_id, product_id, currency ORDER BY place)
), sales AS (
    SELECT *, lag(used_after, 1, 0) OVER (PARTITION BY account_id, product_id, currency ORDER BY place) AS used_before
    FROM used
), matches AS (
    SELECT account_id, product_id, currency, s.price::DECIMAL(28, 2) AS sold_at, b.price::DECIMAL(28, 2) AS bought_at,
           (least(s.used_after, b.bought) - greatest(s.used_before, b.bought - b.quantity))::BIGINT AS units
    FROM sales s
    JOIN running b USING (account_id, product_id, currency)
    WHERE b.transaction_type = 'BUY' AND units > 0
), matched AS (
    SELECT account_id, product_id, currency, sum(units) AS units, sum(units * (sold_at - bought_at)) AS gain,
           sum(units * bought_at) AS used_cost
    FROM matches
    GROUP BY ALL
), totals AS (
    SELECT account_id, product_id, currency, max(bought) AS bought, max(sold) AS sold,
           sum(if(transaction_type = 'BUY', cost, 0)) AS bought_cost
    FROM running
    GROUP BY ALL
)
SELECT account_id, product_id, currency, coalesce(units, 0)::BIGINT AS matched_units,
       (sold - matched_units)::BIGINT AS unmatched_units, coalesce(gain, 0) AS realized_gain,
       (bought - matched_units)::BIGINT AS held_units, bought_cost - coalesce(used_cost, 0) AS held_cost
FROM totals
LEFT JOIN matched USING (account_id, product_id, currency)
