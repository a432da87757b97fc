WITH series AS (
    SELECT sku_id, sum(units_sold) AS units, sum(abs(predicted - units_sold)) AS abs_error,
        abs_error / units > 1.5 * sum(abs_error) OVER () / sum(units) OVER () AS is_poor
    FROM holdout_forecasts JOIN holdout USING (store_id, sku_id, sale_date)
    WHERE model_name = 'TFT' AND units_sold > 0
    GROUP BY store_id, sku_id HAVING units > 50
)
SELECT sku_id, count(*) AS n_stores, count(*) FILTER (is_poor) AS n_poor, sum(units)::BIGINT AS volume,
    100 * sum(abs_error) / volume AS tft_wape, n_poor >= 2 AND n_poor > n_stores / 2 AS is_systematic
FROM series GROUP BY sku_id
