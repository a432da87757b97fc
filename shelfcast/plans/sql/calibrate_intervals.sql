WITH spans AS (
    SELECT model_name, run_date, store_id, sku_id, sale_date, min(low) AS lowest, max(high) AS highest,
        (lowest + highest) / 2 AS middle, greatest((highest - lowest) / 2, 0.5) AS half_width
    FROM intervals GROUP BY model_name, run_date, store_id, sku_id, sale_date
),
stretches AS (
    SELECT model_name, later.run_date,
        list_sort(list(ceil(100 * abs(units_sold - middle) / half_width) / 100))[
            ceil(if(model_name = 'ARIMA', 0.95, 0.8)::DOUBLE * (count(*) + 1))::BIGINT
        ] AS stretch
    FROM spans JOIN fact USING (store_id, sku_id, sale_date)
    JOIN (SELECT DISTINCT run_date FROM spans) later
        ON later.run_date - greatest(sale_date + 1, loaded_at::DATE) BETWEEN 0 AND 55
    WHERE units_sold IS NOT NULL GROUP BY model_name, later.run_date
)
SELECT model_name, run_date, store_id, sku_id, sale_date, stretch,
    coalesce(middle - stretch * half_width, lowest) AS lower_bound,
    coalesce(middle + stretch * half_width, highest) AS upper_bound
FROM spans LEFT JOIN stretches USING (model_name, run_date)
