SELECT category, quantile_level, count(*) AS n, sum(units_sold)::BIGINT AS demand_units,
    sum(greatest(units_sold - stock, 0))::BIGINT AS short_units,
    sum(greatest(stock - units_sold, 0))::BIGINT AS surplus_units,
    1 - short_units / nullif(demand_units, 0) AS fill_rate
FROM (SELECT *, greatest(ceil(predicted), 0)::BIGINT AS stock FROM quantiles WHERE run_date = '2025-01-01')
JOIN holdout USING (store_id, sku_id, sale_date)
WHERE units_sold >= 0
GROUP BY category, quantile_level
