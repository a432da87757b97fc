SELECT run_date, count(*) AS n, model_name, 100 * sum(abs(estimate - units_sold)) / sum(units_sold) AS wape_pct
FROM (
    SELECT run_date, units_sold, unnest(['ARIMA', 'TFT', 'BLEND']) AS model_name,
        unnest([arima, tft, predicted]) AS estimate
    FROM blended JOIN fact USING (store_id, sku_id, sale_date)
    WHERE units_sold > 0 AND arima IS NOT NULL AND tft IS NOT NULL
)
GROUP BY run_date, model_name
