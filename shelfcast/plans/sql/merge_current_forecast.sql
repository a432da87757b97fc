SELECT model_name, store_id, sku_id, sale_date, run_date, predicted
FROM forecasts QUALIFY run_date = max(run_date) OVER (PARTITION BY model_name, store_id, sku_id, sale_date)
