SELECT model_name, sale_date - run_date + 1 AS step, count(*) AS n, sum(units_sold)::BIGINT AS total_actual,
    100 * sum(abs(predicted - units_sold)) / sum(units_sold) AS wape_pct
FROM forecasts JOIN fact USING (store_id, sku_id, sale_date)
WHERE step BETWEEN 1 AND 28 AND units_sold > 0
GROUP BY ALL
