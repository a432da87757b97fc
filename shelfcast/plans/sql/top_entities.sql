SELECT 'store' AS entity, store_id AS entity_id, place, revenue::DECIMAL(28, 4) AS revenue
FROM store_ranking WHERE place <= 30
UNION ALL
SELECT 'sku', sku_id, place, revenue::DECIMAL(28, 4) FROM sku_ranking WHERE place <= 100
