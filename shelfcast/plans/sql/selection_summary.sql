WITH selected AS (
    SELECT selection, store_id, sku_id, net_revenue,
        sum(net_revenue) OVER (PARTITION BY selection, sku_id) AS sku_revenue
    FROM (SELECT *, unnest(['univariate', 'covariate']) AS selection FROM fact WHERE sale_year = 2024)
    JOIN sku_ranking k USING (sku_id)
    JOIN store_ranking s USING (store_id)
    WHERE if(selection = 'univariate', revenue_rank <= 200, s.place <= 30 AND k.place <= 100)
)
SELECT selection, count(DISTINCT store_id) AS n_stores, count(DISTINCT sku_id) AS n_skus,
    count(DISTINCT (store_id, sku_id)) FILTER (sku_id IS NOT NULL) AS n_series,
    sum(net_revenue)::DECIMAL(28, 4) AS revenue,
    min(sku_revenue)::DECIMAL(28, 4) AS min_sku_revenue,
    max(sku_revenue)::DECIMAL(28, 4) AS max_sku_revenue,
    sum(net_revenue) / nullif((SELECT sum(k.revenue) FROM sku_ranking k), 0) AS revenue_share
FROM (VALUES ('univariate'), ('covariate')) names (selection) LEFT JOIN selected USING (selection)
GROUP BY selection
