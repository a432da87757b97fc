WITH in_force AS (
    SELECT store_id, sku_id, forecast_timestamp::DATE AS sale_date, run_date,
        prediction_interval_lower_bound AS lower_bound, prediction_interval_upper_bound AS upper_bound
    FROM arima_feed
    WHERE isfinite(lower_bound) AND isfinite(upper_bound) AND lower_bound <= upper_bound AND run_date <= sale_date
    QUALIFY row_number() OVER (
        PARTITION BY store_id, sku_id, sale_date ORDER BY run_date DESC, forecast_timestamp DESC
    ) = 1
)
SELECT DISTINCT store_id, sku_id, sale_date, units_sold, run_date, lower_bound, upper_bound,
    if(units_sold < lower_bound, 'below', 'above') AS direction
FROM sales_facts_raw JOIN in_force USING (store_id, sku_id, sale_date)
WHERE units_sold NOT BETWEEN lower_bound AND upper_bound
