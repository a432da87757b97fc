WITH covered AS (
    SELECT DISTINCT store_id, sku_id, sale_date, holiday_name, units AS event_units
    FROM daily JOIN custom_holidays c
        ON sale_date BETWEEN first_date AND last_date AND (c.region IS NULL OR c.region = daily.region)
),
compared AS (
    SELECT store_id, sku_id, category, holiday_name, event_date, event_units, avg(units) AS baseline
    FROM (
        SELECT * RENAME (sale_date AS event_date), covered.sale_date + unnest([-14, -7, 7, 14]) AS sale_date
        FROM covered
    )
    JOIN (FROM daily ANTI JOIN covered USING (store_id, sku_id, sale_date)) USING (store_id, sku_id, sale_date)
    GROUP BY ALL
)
SELECT holiday_name, category, count(*) AS n_days, sum(event_units) AS total_units,
    sum(baseline) AS total_baseline, if(total_baseline > 0, total_units / total_baseline, NULL) AS lift_ratio
FROM compared GROUP BY holiday_name, category
