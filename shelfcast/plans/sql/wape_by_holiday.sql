SELECT if(is_holiday, 'Holiday', 'Non-Holiday') AS day_type, count(*) AS n,
    sum(units_sold)::BIGINT AS total_actual, 100 * sum(arima_error) / total_actual AS arima_wape,
    100 * sum(tft_error) / total_actual AS tft_wape, arima_wape - tft_wape AS improvement_pp
FROM head_to_head GROUP BY day_type
