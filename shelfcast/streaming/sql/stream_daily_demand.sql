WITH newest AS (
    FROM fact
    QUALIFY row_number() OVER (
        PARTITION BY store_id, sku_id, sale_date
        ORDER BY loaded_at DESC, units_sold DESC NULLS LAST, net_revenue DESC NULLS LAST
    ) = 1
)
SELECT sale_date, region, category, count(*) AS n_series, sum(units_sold)::BIGINT AS units_sold,
    sum(net_revenue)::DECIMAL(28, 4) AS net_revenue
FROM newest GROUP BY ALL
