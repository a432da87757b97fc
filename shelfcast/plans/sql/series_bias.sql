WITH in_force AS (
    FROM forecasts WHERE sale_date BETWEEN '2025-01-01' AND '2025-01-28' AND sale_date - run_date BETWEEN 0 AND 27
    QUALIFY run_date = max(run_date) OVER (PARTITION BY model_name, store_id, sku_id, sale_date)
)
SELECT model_name, store_id, sku_id, count(*) AS n_days,
    count(*) FILTER (predicted - units > 0.5) AS n_over, count(*) FILTER (predicted - units < -0.5) AS n_under,
    avg(predicted - units) AS mean_error,
    CASE WHEN abs(n_over - n_under) <= 3 * sqrt(n_over + n_under) THEN 'none'
        WHEN n_over > n_under THEN 'over' ELSE 'under' END AS bias
FROM in_force JOIN daily USING (store_id, sku_id, sale_date)
GROUP BY model_name, store_id, sku_id
