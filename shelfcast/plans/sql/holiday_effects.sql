WITH wanted AS (
    SELECT store_id, sku_id, holiday, holiday_date, units AS holiday_units,
        holiday_date + unnest([-14, -7, 7, 14]) AS sale_date
    FROM daily JOIN us_holidays ON daily.sale_date = holiday_date
),
compared AS (
    SELECT store_id, sku_id, holiday, holiday_date, holiday_units, avg(units) AS baseline
    FROM wanted JOIN daily USING (store_id, sku_id, sale_date)
    WHERE sale_date NOT IN (SELECT holiday_date FROM us_holidays)
    GROUP BY ALL
)
SELECT store_id, sku_id, holiday, count(*) AS n_years, avg(holiday_units) AS mean_units,
    avg(baseline) AS mean_baseline, avg(holiday_units - baseline) AS lift
FROM compared GROUP BY ALL
