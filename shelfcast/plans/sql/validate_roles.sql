WITH counted AS (
    SELECT store_id, sku_id,
        count(DISTINCT sale_date) FILTER (n_that_day > 1) AS repeated_day,
        max(sale_date) - min(sale_date) + 1 - count(DISTINCT sale_date) AS missing_day,
        count(*) - count(units_sold) AS null_target,
        count(*) FILTER (promo_flag IS NULL OR price IS NULL OR isfinite(weather_temp_f) IS NOT TRUE)
            AS null_covariate,
        count(*) - count(region || category || brand || store_format || regular_price || lifecycle)
            AS null_attribute
    FROM (SELECT *, count(*) OVER (PARTITION BY store_id, sku_id, sale_date) AS n_that_day FROM training)
    GROUP BY ALL
)
SELECT *
FROM counted UNPIVOT (
    n_violations FOR rule IN (repeated_day, missing_day, null_target, null_covariate, null_attribute)
)
WHERE n_violations > 0
