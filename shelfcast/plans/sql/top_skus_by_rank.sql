SELECT sku_id, revenue::DECIMAL(28, 4) AS rev_2024, revenue_rank
FROM sku_ranking WHERE revenue_rank <= 200 ORDER BY revenue_rank, sku_id
