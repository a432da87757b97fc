WITH series AS (
    SELECT store_id, sku_id, category, sum(units_sold)::BIGINT AS volume,
        100 * sum(arima_error) / volume AS arima_wape, 100 * sum(tft_error) / volume AS tft_wape,
        arima_wape - tft_wape AS improvement_pp
    FROM head_to_head GROUP BY store_id, sku_id, category
)
SELECT row_number() OVER (ORDER BY round(improvement_pp, 6) DESC, store_id, sku_id) AS place, *
FROM series QUALIFY place <= 5
