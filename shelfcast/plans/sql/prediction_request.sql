SELECT * REPLACE (if(year(sale_date) = 2024, units_sold, NULL) AS units_sold)
FROM covariate_rows SEMI JOIN training USING (store_id, sku_id)
WHERE sale_date BETWEEN '2024-07-05' AND '2025-01-28'
