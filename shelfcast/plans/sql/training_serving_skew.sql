WITH counts AS (
    SELECT feature, value, count(*) FILTER (sale_year < 2025) / (SELECT count(*) FROM training) AS trained,
        count(*) FILTER (sale_year = 2025) / (SELECT count(*) FROM holdout) AS served
    FROM (
        SELECT sale_year,
            unnest(['store_id', 'sku_id', 'region', 'category', 'brand', 'store_format', 'lifecycle']) AS feature,
            unnest([store_id, sku_id, region, category, brand, store_format, lifecycle]) AS value
        FROM (FROM training UNION ALL FROM holdout)
    )
    WHERE EXISTS (FROM training) AND EXISTS (FROM holdout)
    GROUP BY feature, value
)
SELECT feature, count(*) FILTER (trained > 0) AS n_training_values, count(*) FILTER (served > 0) AS n_serving_values,
    count(*) FILTER (trained = 0) AS n_unseen_values, sum(if(trained = 0, served, 0)) AS unseen_row_share,
    sum(abs(trained - served)) / 2 AS total_variation
FROM counts GROUP BY ALL
