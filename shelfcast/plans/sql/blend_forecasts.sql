SELECT run_date, store_id, sku_id, sale_date, arima, tft, tft_weight, predicted FROM blended
