SELECT sale_date, count(*) AS n_rows, count(*) FILTER (loaded_at >= '2025-01-01') AS n_added,
    sum(units_sold)::BIGINT AS units_sold, sum(net_revenue)::DECIMAL(28, 4) AS net_revenue
FROM fact GROUP BY ALL
