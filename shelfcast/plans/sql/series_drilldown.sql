WITH a AS (FROM holdout_forecasts WHERE model_name = 'ARIMA'),
t AS (FROM holdout_forecasts WHERE model_name = 'TFT')
SELECT store_id, sku_id, sale_date, strftime(sale_date, '%a') AS day_name, units_sold AS actual,
    a.predicted AS arima, t.predicted AS tft, promo_flag IS NOT DISTINCT FROM 1 AS is_promo, is_holiday
FROM holdout
JOIN (SELECT store_id, sku_id FROM a INTERSECT SELECT store_id, sku_id FROM t) USING (store_id, sku_id)
LEFT JOIN a USING (store_id, sku_id, sale_date)
LEFT JOIN t USING (store_id, sku_id, sale_date)
