WITH compared AS (
    SELECT *, avg(units_sold) FILTER (promo_flag = 0)
        OVER (PARTITION BY store_id, sku_id, sale_year, sale_month) AS baseline
    FROM fact WHERE units_sold >= 0
)
SELECT category, sale_year, count(*) AS n_promo_rows, sum(units_sold)::BIGINT AS promo_units,
    sum(baseline) AS baseline_units, promo_units / nullif(baseline_units, 0) AS lift_ratio
FROM compared WHERE promo_flag = 1 AND baseline IS NOT NULL
GROUP BY category, sale_year
