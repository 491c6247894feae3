-- uses: fact_transaction
SELECT d::DATE AS calendar_date, year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter,
       month(d)::INTEGER AS month, day(d)::INTEGER AS day, isodow(d)::INTEGER AS iso_weekday
FROM (SELECT unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY)) AS d
      FROM fact_transaction)
