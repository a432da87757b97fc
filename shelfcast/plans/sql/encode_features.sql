WITH scalings AS (
    SELECT avg(price) AS price_mean, nullif(stddev(price), 0) AS price_sd,
        avg(weather_temp_f) FILTER (isfinite(weather_temp_f)) AS weather_mean,
        nullif(stddev(weather_temp_f) FILTER (isfinite(weather_temp_f)), 0) AS weather_sd,
        avg(regular_price) AS regular_mean, nullif(stddev(regular_price), 0) AS regular_sd
    FROM training
),
counts AS (
    SELECT feature, value, count(*) AS n
    FROM (SELECT store_id, sku_id, region, category, brand, store_format, lifecycle FROM training)
    UNPIVOT (value FOR feature IN (store_id, sku_id, region, category, brand, store_format, lifecycle))
    GROUP BY ALL
),
codes AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) AS code FROM counts),
flags AS (
    SELECT promo_flag, row_number() OVER (ORDER BY count(*) DESC, promo_flag) AS code
    FROM training WHERE promo_flag IS NOT NULL GROUP BY promo_flag
)
SELECT store_id, sku_id, sale_date, sale_date - DATE '2020-01-01' AS day_number,
    coalesce((price - price_mean) / price_sd, 0) AS price_z,
    coalesce(if(isfinite(weather_temp_f), weather_temp_f - weather_mean, 0) / weather_sd, 0) AS weather_temp_f_z,
    coalesce((regular_price - regular_mean) / regular_sd, 0) AS regular_price_z,
    coalesce((SELECT code FROM flags WHERE flags.promo_flag = fact.promo_flag), 0) AS promo_flag_code,
    coalesce((SELECT code FROM codes WHERE feature = 'store_id' AND value = store_id), 0) AS store_id_code,
    coalesce((SELECT code FROM codes WHERE feature = 'sku_id' AND value = sku_id), 0) AS sku_id_code,
    coalesce((SELECT code FROM codes WHERE feature = 'region' AND value = region), 0) AS region_code,
    coalesce((SELECT code FROM codes WHERE feature = 'category' AND value = category), 0) AS category_code,
    coalesce((SELECT code FROM codes WHERE feature = 'brand' AND value = brand), 0) AS brand_code,
    coalesce((SELECT code FROM codes WHERE feature = 'store_format' AND value = store_format), 0)
        AS store_format_code,
    coalesce((SELECT code FROM codes WHERE feature = 'lifecycle' AND value = lifecycle), 0) AS lifecycle_code
FROM (SELECT *, unnest(learned) FROM (SELECT *, (SELECT scalings FROM scalings) AS learned FROM fact)) fact
