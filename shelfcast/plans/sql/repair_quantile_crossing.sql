SELECT run_date, store_id, sku_id, sale_date, min(q.predicted) AS p10, median(q.predicted) AS p50,
    max(q.predicted) AS p90,
    list(q.predicted ORDER BY quantile_level) <> list(q.predicted ORDER BY q.predicted) AS was_crossed
FROM quantiles q
SEMI JOIN (FROM quantile_rows WHERE list_sort(levels) = [0.1, 0.5, 0.9]::DOUBLE[])
    USING (run_date, store_id, sku_id, sale_date)
GROUP BY ALL HAVING count(*) = 3
