SELECT 'sales_facts_raw' AS table_name, year(sale_date) AS sale_year, count(*) AS n_rows,
    sum(units_sold)::BIGINT AS units_sold, sum(net_revenue)::DECIMAL(28, 4) AS net_revenue
FROM sales_facts_raw GROUP BY ALL
UNION ALL SELECT 'stores', NULL, count(*), NULL, NULL FROM stores
UNION ALL SELECT 'skus', NULL, count(*), NULL, NULL FROM skus
