SELECT DISTINCT run_date, series_id, store_id, sku_id, sale_date, predicted
FROM quantile_rows WHERE run_date = (SELECT max(run_date) FROM tft_feed) AND sale_date IS NOT NULL
