WITH run AS (FROM delivered WHERE run_date = '2025-01-01')
SELECT model_name, if(grouping(category) = 1, 'OVERALL', category) AS category, count(*) AS n,
    sum(abs(predicted - units_sold)) AS total_abs_error, sum(units_sold)::BIGINT AS total_actual,
    round((100 * total_abs_error / total_actual)::DECIMAL(38, 9), 2)::DOUBLE AS weighted_mape_pct
FROM (FROM run QUALIFY bool_or(model_name = 'TFT') OVER (PARTITION BY store_id, sku_id))
JOIN holdout USING (store_id, sku_id, sale_date)
WHERE units_sold > 0
GROUP BY model_name, ROLLUP (category)
ORDER BY 2 NULLS FIRST, 1
