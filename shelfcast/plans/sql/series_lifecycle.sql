SELECT store_id, sku_id, min(sale_date) AS first_date, max(sale_date) AS last_date, count(*) AS n_observed,
    last_date - first_date + 1 - n_observed AS n_missing,
    coalesce(max(next_date - sale_date - 1), 0) AS longest_gap,
    count(*) FILTER (units = 0) AS n_zero, avg(units) AS mean_units,
    CASE WHEN year(last_date) < 2025 THEN 'ended' WHEN year(first_date) >= 2025 THEN 'new' ELSE 'running' END
        AS stage
FROM (SELECT *, lead(sale_date) OVER (PARTITION BY store_id, sku_id ORDER BY sale_date) AS next_date FROM daily)
GROUP BY store_id, sku_id
