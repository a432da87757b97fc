-- Common table expressions that every other statement may use. Dates and sizes are the default settings.
fact AS (
    SELECT sale_date, store_id, sku_id, units_sold, net_revenue, price, weather_temp_f, promo_flag,
        year(sale_date) AS sale_year,
        month(sale_date) AS sale_month,
        dayofweek(sale_date) + 1 AS day_of_week,
        dayofyear(sale_date) AS day_of_year,
        isodow(sale_date) >= 6 AS is_weekend,
        strftime(sale_date, '%m-%d')
            IN ('01-01', '02-14', '07-04', '10-31', '11-28', '12-24', '12-25', '12-31') AS is_holiday,
        stores.* EXCLUDE (store_id), skus.* EXCLUDE (sku_id), loaded_at
    FROM sales_facts_raw JOIN stores USING (store_id) JOIN skus USING (sku_id)
),
training AS (FROM fact WHERE sale_year BETWEEN 2020 AND 2024),
holdout AS (FROM fact WHERE sale_date BETWEEN '2025-01-01' AND '2025-01-28'),
daily AS (
    SELECT store_id, sku_id, region, category, sale_date, avg(units_sold) AS units,
        count(*) FILTER (promo_flag = 1) > 0 AS on_promo
    FROM fact GROUP BY ALL HAVING count(units_sold) > 0
),
gapless AS (
    SELECT store_id, sku_id, days.sale_date, earlier.sale_date = days.sale_date AS observed,
        earlier.units + coalesce((later.units - earlier.units) * (days.sale_date - earlier.sale_date)
            / nullif(later.sale_date - earlier.sale_date, 0), 0) AS units
    FROM (
        SELECT store_id, sku_id,
            unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
        FROM daily GROUP BY store_id, sku_id
    ) days
    ASOF JOIN daily earlier USING (store_id, sku_id, sale_date)
    ASOF JOIN (SELECT store_id AS store, sku_id AS sku, sale_date, units FROM daily) later
        ON store = days.store_id AND sku = days.sku_id AND days.sale_date <= later.sale_date
),
sku_ranking AS (
    SELECT sku_id, category, sum(net_revenue) AS revenue,
        rank() OVER (ORDER BY revenue DESC NULLS LAST) AS revenue_rank,
        row_number() OVER (ORDER BY revenue DESC NULLS LAST, sku_id) AS place
    FROM fact WHERE sale_year = 2024 GROUP BY sku_id, category
),
store_ranking AS (
    SELECT store_id, sum(net_revenue) AS revenue,
        row_number() OVER (ORDER BY revenue DESC NULLS LAST, store_id) AS place
    FROM fact WHERE sale_year = 2024 GROUP BY store_id
),
covariate_rows AS (
    SELECT store_id || '_' || sku_id AS series_id, store_id, sku_id, sale_date,
        units_sold::DOUBLE AS units_sold, promo_flag, price, weather_temp_f,
        is_holiday::BIGINT AS is_holiday, is_weekend::BIGINT AS is_weekend, day_of_week, sale_month,
        region, category, brand, store_format, regular_price, lifecycle
    FROM fact
    WHERE store_id IN (SELECT store_id FROM store_ranking WHERE place <= 30)
        AND sku_id IN (SELECT sku_id FROM sku_ranking WHERE place <= 100)
),
us_holidays AS (
    SELECT d AS holiday_date,
        CASE
            WHEN strftime(d, '%m-%d') = '01-01' THEN 'new_year'
            WHEN strftime(d, '%m-%d') = '06-19' AND year(d) >= 2021 THEN 'juneteenth'
            WHEN strftime(d, '%m-%d') = '07-04' THEN 'independence_day'
            WHEN strftime(d, '%m-%d') = '11-11' THEN 'veterans_day'
            WHEN strftime(d, '%m-%d') = '12-25' THEN 'christmas'
            WHEN strftime(d, '%a %b') = 'Mon May' AND month(d + 7) = 6 THEN 'memorial_day'
            ELSE CASE (day(d) + 6) // 7 || strftime(d, ' %a %b')
                WHEN '3 Mon Jan' THEN 'mlk_day'
                WHEN '3 Mon Feb' THEN 'presidents_day'
                WHEN '1 Mon Sep' THEN 'labor_day'
                WHEN '2 Mon Oct' THEN 'columbus_day'
                WHEN '4 Thu Nov' THEN 'thanksgiving'
            END
        END AS holiday
    FROM (
        SELECT unnest(generate_series(make_date(year(min(sale_date)), 1, 1),
            make_date(year(max(sale_date)), 12, 31), INTERVAL 1 DAY))::DATE AS d
        FROM sales_facts_raw
    )
    WHERE holiday IS NOT NULL
),
quantile_rows AS (
    SELECT run_date, series_id, store_id, sku_id,
        CASE WHEN regexp_full_match(sale_date, '\d{4}-\d\d-\d\d') AND sale_date >= '0001'
            THEN try_cast(sale_date AS DATE) END AS sale_date,
        CASE WHEN regexp_full_match(predicted_units_sold.value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(predicted_units_sold.value AS DOUBLE))
            THEN try_cast(predicted_units_sold.value AS DOUBLE) END AS predicted,
        predicted_units_sold.quantile_values AS levels,
        predicted_units_sold.quantile_predictions AS estimates
    FROM tft_feed
),
quantiles AS (
    FROM (
        SELECT DISTINCT run_date, store_id, sku_id, sale_date, generate_subscripts(levels, 1) AS array_index,
            unnest(levels) AS quantile_level, unnest(estimates) AS predicted
        FROM quantile_rows WHERE sale_date IS NOT NULL AND len(levels) = len(estimates)
    )
    WHERE isfinite(quantile_level) AND isfinite(predicted)
),
delivered AS (
    SELECT 'ARIMA' AS model_name, run_date, store_id, sku_id, forecast_timestamp::DATE AS sale_date,
        CASE WHEN isfinite(forecast_value) THEN forecast_value END AS predicted
    FROM arima_feed
    UNION ALL
    SELECT 'TFT', run_date, store_id, sku_id, sale_date, predicted FROM quantile_rows
),
forecasts AS (
    SELECT model_name, run_date, store_id, sku_id, sale_date,
        if(count(DISTINCT predicted) = 1, any_value(predicted), avg(predicted)) AS predicted
    FROM delivered WHERE sale_date IS NOT NULL AND predicted IS NOT NULL GROUP BY ALL
),
holdout_forecasts AS (
    FROM forecasts WHERE run_date = '2025-01-01' AND sale_date - run_date BETWEEN 0 AND 27
),
head_to_head AS (
    SELECT holdout.*, abs(a.predicted - units_sold) AS arima_error, abs(t.predicted - units_sold) AS tft_error
    FROM holdout
    JOIN holdout_forecasts a USING (store_id, sku_id, sale_date)
    JOIN holdout_forecasts t USING (store_id, sku_id, sale_date)
    WHERE units_sold > 0 AND a.model_name = 'ARIMA' AND t.model_name = 'TFT'
),
intervals AS (
    FROM (
        SELECT 'ARIMA' AS model_name, run_date, store_id, sku_id, forecast_timestamp::DATE AS sale_date,
            prediction_interval_lower_bound AS low, prediction_interval_upper_bound AS high
        FROM (SELECT DISTINCT * FROM arima_feed)
        UNION ALL
        SELECT DISTINCT 'TFT', run_date, store_id, sku_id, sale_date,
            estimates[list_position(levels, 0.1::DOUBLE)], estimates[list_position(levels, 0.9::DOUBLE)]
        FROM quantile_rows WHERE len(levels) = len(estimates)
    )
    WHERE isfinite(low) AND isfinite(high) AND low <= high AND sale_date - run_date BETWEEN 0 AND 27
),
blended AS (
    WITH offered AS (
        SELECT run_date, store_id, sku_id, sale_date, max(predicted) FILTER (model_name = 'ARIMA') AS arima,
            max(predicted) FILTER (model_name = 'TFT') AS tft
        FROM forecasts WHERE sale_date - run_date BETWEEN 0 AND 27 GROUP BY ALL
    ),
    records AS (
        SELECT later.run_date, store_id, sku_id, count(*) AS n,
            sum(abs(arima - units_sold)) AS a, sum(abs(tft - units_sold)) AS t
        FROM offered JOIN fact USING (store_id, sku_id, sale_date)
        JOIN (SELECT DISTINCT run_date FROM offered) later
            ON later.run_date - greatest(sale_date + 1, loaded_at::DATE) BETWEEN 0 AND 55
        WHERE arima + tft + units_sold IS NOT NULL GROUP BY ALL
    ),
    pooled AS (SELECT run_date, sum(a) ^ 2 / nullif(sum(a) ^ 2 + sum(t) ^ 2, 0) AS usual FROM records GROUP BY ALL)
    SELECT offered.*,
        CASE WHEN tft IS NULL THEN 0 WHEN arima IS NULL THEN 1
            ELSE (coalesce(n, 0) * coalesce(a ^ 2 / nullif(a ^ 2 + t ^ 2, 0), 0.5) + 7 * coalesce(usual, 0.9))
                / (coalesce(n, 0) + 7) END AS tft_weight,
        coalesce(arima + tft_weight * (tft - arima), arima, tft) AS predicted
    FROM offered LEFT JOIN records USING (run_date, store_id, sku_id) LEFT JOIN pooled USING (run_date)
)
