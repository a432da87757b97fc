SELECT sale_date, store_id, sku_id, units_sold
FROM training WHERE sku_id IN (SELECT sku_id FROM sku_ranking WHERE revenue_rank <= 200)
