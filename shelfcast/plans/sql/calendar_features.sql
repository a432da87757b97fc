WITH days AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS day FROM fact
)
SELECT day AS sale_date, year(day) AS sale_year, month(day) AS sale_month, dayofweek(day) + 1 AS day_of_week,
    dayofyear(day) AS day_of_year, isodow(day) >= 6 AS is_weekend,
    strftime(day, '%m-%d') IN ('01-01', '02-14', '07-04', '10-31', '11-28', '12-24', '12-25', '12-31') AS is_holiday,
    count(store_id) AS n_rows, sum(units_sold)::BIGINT AS units_sold, sum(net_revenue)::DECIMAL(28, 4) AS net_revenue
FROM days LEFT JOIN fact ON fact.sale_date = day
GROUP BY day
