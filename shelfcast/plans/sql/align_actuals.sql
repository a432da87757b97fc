SELECT model_name, store_id, sku_id, sale_date, category, predicted, units_sold AS actual,
    abs(predicted - units_sold) AS abs_error, count(*) AS n_rows
FROM delivered JOIN holdout USING (store_id, sku_id, sale_date)
WHERE run_date = '2025-01-01' AND units_sold > 0
GROUP BY ALL
