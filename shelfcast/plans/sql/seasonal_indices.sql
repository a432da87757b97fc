WITH compared AS (
    SELECT *, avg(units_sold) OVER (PARTITION BY store_id, sku_id) AS usual FROM fact WHERE units_sold >= 0
)
SELECT category, cycle, slot, count(*) AS n_rows, sum(units_sold)::BIGINT AS total_units,
    sum(usual) AS expected_units, total_units / nullif(expected_units, 0) AS seasonal_index
FROM (SELECT *, unnest(['weekday', 'month']) AS cycle, unnest([day_of_week, sale_month]) AS slot FROM compared)
GROUP BY category, cycle, slot
