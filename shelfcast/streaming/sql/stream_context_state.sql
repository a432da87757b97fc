SELECT store_id, sku_id, last_date, any_value(units) FILTER (sale_date = last_date) AS last_units,
    count(*) AS n_context, avg(units) FILTER (sale_date > last_date - 7) AS mean_7,
    avg(units) FILTER (sale_date > last_date - 28) AS mean_28, avg(units) AS mean_180, count(*) >= 28 AS is_ready
FROM (SELECT *, max(sale_date) OVER (PARTITION BY store_id, sku_id) AS last_date FROM daily)
WHERE sale_date > last_date - 180
GROUP BY ALL
