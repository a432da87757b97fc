SELECT run_date, sale_date, count(*) AS n, sum(units_sold)::BIGINT AS total_actual,
    sum(abs(forecast_value - units_sold)) AS total_abs_error, 100 * total_abs_error / total_actual AS wape_pct
FROM (SELECT DISTINCT *, forecast_timestamp::DATE AS sale_date FROM arima_feed WHERE isfinite(forecast_value))
JOIN sales_facts_raw USING (store_id, sku_id, sale_date)
WHERE units_sold > 0 AND sale_date - run_date BETWEEN 0 AND 27
GROUP BY run_date, sale_date
