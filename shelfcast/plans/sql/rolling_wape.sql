WITH in_force AS (
    FROM forecasts WHERE run_date <= sale_date
    QUALIFY run_date = max(run_date) OVER (PARTITION BY model_name, store_id, sku_id, sale_date)
)
SELECT model_name, sale_date, count(*) OVER that_day AS n_day,
    100 * sum(abs(predicted - units_sold)) OVER that_day / sum(units_sold) OVER that_day AS wape_day,
    count(*) OVER four_weeks AS n_28d,
    100 * sum(abs(predicted - units_sold)) OVER four_weeks / sum(units_sold) OVER four_weeks AS wape_28d
FROM in_force JOIN fact USING (store_id, sku_id, sale_date)
WHERE units_sold > 0
WINDOW that_day AS (PARTITION BY model_name, sale_date),
    four_weeks AS (PARTITION BY model_name ORDER BY sale_date RANGE INTERVAL 27 DAY PRECEDING)
QUALIFY row_number() OVER that_day = 1
