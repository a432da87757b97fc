WITH weeks AS (
    SELECT *, date_trunc('week', sale_date)::DATE AS week_start, loaded_at < week_start + 9 AS on_time
    FROM sales_facts_raw
)
SELECT week_start, sku_id,
    count(*) FILTER (on_time) AS n_rows, coalesce(sum(units_sold) FILTER (on_time), 0)::BIGINT AS units_sold,
    count(*) FILTER (NOT on_time) AS n_late_rows,
    coalesce(sum(units_sold) FILTER (NOT on_time), 0)::BIGINT AS late_units
FROM weeks GROUP BY ALL
