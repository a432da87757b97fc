WITH past AS (
    SELECT *, avg(demand) OVER (PARTITION BY store_id, sku_id) AS own_mean,
        avg(demand) OVER (PARTITION BY sku_id) AS sku_mean
    FROM (SELECT *, greatest(units, 0) AS demand FROM daily WHERE DATE '2024-12-31' - sale_date BETWEEN 0 AND 179)
),
planned AS (
    SELECT DISTINCT ON (store_id, sku_id, sale_date) store_id, sku_id, sale_date, promo_flag
    FROM promo_plan WHERE sale_date BETWEEN '2025-01-01' AND '2025-01-28' AND planned_at < '2025-01-01'
    ORDER BY planned_at DESC, promo_flag DESC NULLS LAST
),
active AS (
    SELECT store_id, sku_id FROM past WHERE sale_date >= '2024-12-04' UNION SELECT store_id, sku_id FROM planned
),
wanted AS (
    SELECT store_id, sku_id, category, sale_date, coalesce(promo_flag = 1, false) AS on_promo,
        (SELECT avg(demand) FROM past) AS of_chain
    FROM (SELECT *, DATE '2025-01-01' + unnest(range(28))::INT AS sale_date FROM active)
    JOIN stores USING (store_id) JOIN skus USING (sku_id) LEFT JOIN planned USING (store_id, sku_id, sale_date)
)
SELECT store_id, sku_id, sale_date, coalesce(n, 0) AS n_context,
    CASE WHEN of_sku IS NOT NULL THEN 'sku' WHEN of_category IS NOT NULL THEN 'category' ELSE 'chain' END AS peers,
    (coalesce(sold, 0) + 3 * coalesce(of_sku, of_category, of_chain, 0) * coalesce(size, 1))
        / (n_context + 3) AS level,
    level * coalesce(lift, 1) AS predicted
FROM wanted
LEFT JOIN (SELECT store_id, sku_id, count(*) AS n, sum(demand) AS sold FROM past GROUP BY ALL) USING (store_id, sku_id)
LEFT JOIN (SELECT sku_id, avg(demand) AS of_sku FROM past GROUP BY ALL) USING (sku_id)
LEFT JOIN (SELECT store_id, (sum(demand) + 20) / (sum(sku_mean) + 20) AS size FROM past GROUP BY ALL) USING (store_id)
LEFT JOIN (SELECT category, avg(demand) AS of_category FROM past GROUP BY ALL) categories
    ON categories.category IS NOT DISTINCT FROM wanted.category
LEFT JOIN (
    SELECT category, isodow(sale_date) AS weekday, on_promo, (sum(demand) + 20) / (sum(own_mean) + 20) AS lift
    FROM past GROUP BY ALL
) kinds ON kinds.category IS NOT DISTINCT FROM wanted.category
    AND kinds.weekday = isodow(sale_date) AND kinds.on_promo = wanted.on_promo
WHERE n_context < 28
