WITH series AS (
    SELECT store_id, sku_id, category, sum(units_sold)::BIGINT AS volume,
        100 * sum(abs(predicted - units_sold)) / volume AS tft_wape
    FROM holdout_forecasts JOIN holdout USING (store_id, sku_id, sale_date)
    WHERE model_name = 'TFT' AND units_sold > 0
    GROUP BY store_id, sku_id, category HAVING volume > 50
)
SELECT row_number() OVER (ORDER BY round(tft_wape, 6) DESC, store_id, sku_id) AS place, *
FROM series QUALIFY place <= 5
