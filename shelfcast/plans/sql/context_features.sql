WITH examples AS (
    SELECT *, ((sale_date - DATE '2025-01-01') % 28 + 28) % 28 + 1 AS step, sale_date - step::INT AS origin_date
    FROM daily
)
SELECT e.store_id, e.sku_id, e.sale_date, origin_date, step, e.units AS target, e.on_promo,
    avg(past.units) FILTER (past.sale_date > origin_date - 7) AS mean_7,
    avg(past.units) FILTER (past.sale_date > origin_date - 28) AS mean_28,
    avg(past.units) AS mean_180,
    count(past.units) AS n_context,
    max(past.units) FILTER (past.sale_date > origin_date - 7 AND (e.sale_date - past.sale_date) % 7 = 0)
        AS same_weekday
FROM examples e
LEFT JOIN daily past ON past.store_id = e.store_id AND past.sku_id = e.sku_id
    AND past.sale_date BETWEEN origin_date - 179 AND origin_date
GROUP BY ALL
