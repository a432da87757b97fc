WITH centred AS (
    SELECT *, weather_temp_f - avg(weather_temp_f) OVER cell AS x, units_sold - avg(units_sold) OVER cell AS y,
        weather_temp_f > min(weather_temp_f) OVER cell AS x_varies, units_sold > min(units_sold) OVER cell AS y_varies
    FROM fact WHERE units_sold >= 0 AND isfinite(weather_temp_f) AND promo_flag = 0
    WINDOW cell AS (PARTITION BY store_id, sku_id, sale_year, sale_month)
)
SELECT category, region, count(*) AS n_rows,
    if(bool_or(x_varies), sum(x * y) / sum(x * x), NULL) AS units_per_degree,
    if(bool_or(x_varies) AND bool_or(y_varies), sum(x * y) / sqrt(sum(x * x) * sum(y * y)), NULL) AS correlation
FROM centred GROUP BY ALL
