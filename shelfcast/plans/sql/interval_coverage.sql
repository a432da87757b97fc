SELECT model_name, run_date, count(*) AS n, count(*) FILTER (units_sold < low) AS n_below,
    count(*) FILTER (units_sold > high) AS n_above, (n - n_below - n_above) / n AS coverage,
    avg(high - low) AS mean_width
FROM intervals JOIN fact USING (store_id, sku_id, sale_date)
WHERE units_sold IS NOT NULL
GROUP BY model_name, run_date
