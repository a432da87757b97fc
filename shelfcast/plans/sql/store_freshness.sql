SELECT store_id, count(sale_date) AS n_rows, max(sale_date) AS last_sale_date, max(loaded_at) AS last_loaded_at,
    count(*) FILTER (loaded_at::DATE - sale_date > 1) AS n_late_rows,
    max(loaded_at::DATE - sale_date) AS max_delay_days,
    coalesce(max(sale_date) - min(sale_date) + 1 - count(DISTINCT sale_date), 0) AS n_silent_days,
    (SELECT max(sale_date) FROM sales_facts_raw) - max(sale_date) AS days_behind
FROM stores LEFT JOIN sales_facts_raw USING (store_id)
GROUP BY store_id
