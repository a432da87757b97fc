SELECT if(grouping(category) = 1, 'OVERALL', category) AS category,
    nullif(count(DISTINCT (store_id, sku_id)), 0) AS n_series, nullif(count(*), 0) AS n_predictions,
    sum(units_sold)::BIGINT AS total_actual,
    round((100 * sum(abs(predicted - units_sold)) / total_actual)::DECIMAL(38, 9), 2)::DOUBLE AS weighted_mape_pct
FROM delivered JOIN holdout USING (store_id, sku_id, sale_date)
WHERE model_name = 'ARIMA' AND run_date = '2025-01-01' AND units_sold > 0
GROUP BY ROLLUP (category)
ORDER BY weighted_mape_pct NULLS FIRST, 1 NULLS FIRST
