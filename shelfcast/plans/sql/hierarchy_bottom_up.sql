SELECT model_name, sale_date,
    CASE grouping(region, store_id, category)
        WHEN 4 THEN 'store_category' WHEN 2 THEN 'region_category' WHEN 3 THEN 'region' ELSE 'total'
    END AS node_level,
    region, store_id, category, count(*) AS n_series, sum(predicted) AS forecast
FROM holdout_forecasts JOIN stores USING (store_id) JOIN skus USING (sku_id)
GROUP BY model_name, sale_date, GROUPING SETS ((store_id, category), (region, category), (region), ())
