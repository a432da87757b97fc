SELECT sale_year, count(*) AS n_rows, count(DISTINCT store_id) AS n_stores, count(DISTINCT sku_id) AS n_skus,
    count(DISTINCT (store_id, sku_id)) AS n_series, count(DISTINCT category) AS n_categories,
    min(sale_date) AS first_date, max(sale_date) AS last_date,
    sum(units_sold)::BIGINT AS units_sold, sum(net_revenue)::DECIMAL(28, 4) AS net_revenue
FROM fact GROUP BY ROLLUP (sale_year)
