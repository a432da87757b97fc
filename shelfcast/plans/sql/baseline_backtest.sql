WITH targets AS (
    SELECT *, sale_date - 1 - (((sale_date - DATE '2025-01-01') % 28 + 28) % 28)::INT AS origin_date
    FROM daily WHERE units > 0
),
naive AS (
    SELECT t.store_id, t.sku_id, t.sale_date, origin_date, t.category, t.units, avg(past.units) AS usual,
        arg_max(past.units, past.sale_date) FILTER ((t.sale_date - past.sale_date) % 7 = 0) AS last_week
    FROM targets t
    JOIN daily past ON past.store_id = t.store_id AND past.sku_id = t.sku_id
        AND past.sale_date BETWEEN origin_date - 27 AND origin_date
    GROUP BY ALL
)
SELECT origin_date, category, model_name, count(*) AS n, sum(units) AS total_actual,
    100 * sum(abs(predicted - units)) / sum(units) AS wape_pct
FROM (
    SELECT *, unnest(['MEAN28', 'SEASONAL_NAIVE']) AS model_name, unnest([usual, last_week]) AS predicted
    FROM naive WHERE last_week IS NOT NULL
)
GROUP BY ALL
