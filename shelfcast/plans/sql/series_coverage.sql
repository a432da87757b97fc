WITH actuals AS (
    SELECT DISTINCT model_name, run_date, store_id, sku_id, sale_date, true AS was_sold
    FROM (SELECT DISTINCT model_name, run_date FROM forecasts)
    JOIN fact ON sale_date BETWEEN run_date AND run_date + 27 AND units_sold > 0
)
SELECT model_name, run_date, store_id, sku_id, count(predicted) AS n_forecast_days, count(was_sold) AS n_sold_days,
    count(predicted) FILTER (was_sold) AS n_scored_days,
    CASE WHEN n_scored_days > 0 THEN 'scored' WHEN n_forecast_days > 0 THEN 'lost' ELSE 'missed' END AS status
FROM forecasts FULL JOIN actuals USING (model_name, run_date, store_id, sku_id, sale_date)
GROUP BY model_name, run_date, store_id, sku_id
