SELECT store_id, sku_id, split, min(sale_date) AS first_date, max(sale_date) AS last_date, count(*) AS n_rows,
    sum(units_sold)::BIGINT AS units_sold, sum(net_revenue)::DECIMAL(28, 4) AS net_revenue
FROM (SELECT 'training' AS split, * FROM training UNION ALL SELECT 'holdout', * FROM holdout)
GROUP BY ALL
