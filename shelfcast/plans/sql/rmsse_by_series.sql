WITH naive AS (
    SELECT a.store_id, a.sku_id, sqrt(avg((a.units - b.units) ^ 2)) AS naive_rmse
    FROM daily a JOIN daily b ON a.store_id = b.store_id AND a.sku_id = b.sku_id AND a.sale_date + 1 = b.sale_date
    WHERE year(a.sale_date) >= 2020 AND year(b.sale_date) <= 2024
    GROUP BY ALL
)
SELECT model_name, store_id, sku_id, count(*) AS n, sqrt(avg((predicted - units) ^ 2)) AS rmse, naive_rmse,
    rmse / nullif(naive_rmse, 0) AS rmsse
FROM holdout_forecasts JOIN daily USING (store_id, sku_id, sale_date) LEFT JOIN naive USING (store_id, sku_id)
GROUP BY model_name, store_id, sku_id, naive_rmse
