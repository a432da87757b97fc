WITH runs AS (
    SELECT model_name, run_date, count(DISTINCT (store_id, sku_id)) AS n_series, count(*) AS n_predictions
    FROM forecasts GROUP BY ALL
),
actuals AS (
    SELECT model_name, run_date, store_id, sku_id, sale_date
    FROM runs JOIN fact ON sale_date BETWEEN run_date AND run_date + 27 AND units_sold > 0
),
scored AS (
    SELECT model_name, run_date, count(DISTINCT (store_id, sku_id)) AS n
    FROM actuals JOIN forecasts USING (model_name, run_date, store_id, sku_id, sale_date) GROUP BY ALL
),
missed AS (
    SELECT model_name, run_date, count(DISTINCT (store_id, sku_id)) AS n
    FROM actuals ANTI JOIN forecasts USING (model_name, run_date, store_id, sku_id) GROUP BY ALL
)
SELECT runs.*, coalesce(scored.n, 0) AS n_series_scored, n_series - n_series_scored AS n_series_lost,
    coalesce(missed.n, 0) AS n_series_missed
FROM runs LEFT JOIN scored USING (model_name, run_date) LEFT JOIN missed USING (model_name, run_date)
