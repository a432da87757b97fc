SELECT store_id, sku_id,
    count(DISTINCT sale_date) FILTER (sale_date BETWEEN '2024-07-05' AND '2024-12-31' AND units_sold IS NOT NULL)
        AS n_context_days,
    count(DISTINCT sale_date) FILTER (sale_year = 2025) AS n_horizon_days,
    CASE WHEN n_horizon_days = 0 THEN 'no_horizon' WHEN n_context_days < 28 THEN 'short_context' ELSE 'ok' END
        AS status
FROM (FROM training UNION ALL FROM holdout)
GROUP BY store_id, sku_id
