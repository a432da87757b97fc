WITH sku_places AS (
    SELECT sku_id, row_number() OVER (PARTITION BY category ORDER BY place) AS sku_place FROM sku_ranking
)
SELECT category, store_id, sku_id, place AS store_place, sku_place, count(*) AS n_rows,
    (sum(net_revenue) FILTER (sale_year = 2024))::DECIMAL(28, 4) AS rev_2024
FROM training JOIN store_ranking USING (store_id) JOIN sku_places USING (sku_id)
WHERE place <= 30 AND sku_place <= 15
GROUP BY ALL
