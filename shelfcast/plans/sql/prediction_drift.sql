WITH kept AS (
    SELECT model_name, run_date, category, predicted,
        dense_rank() OVER (PARTITION BY model_name ORDER BY run_date) AS run_number
    FROM forecasts JOIN skus USING (sku_id) WHERE sale_date - run_date BETWEEN 0 AND 27
),
compared AS (
    SELECT *, abs(count(*) FILTER (is_new) OVER so_far / count(*) FILTER (is_new) OVER whole
        - count(*) FILTER (NOT is_new) OVER so_far / count(*) FILTER (NOT is_new) OVER whole) AS distance
    FROM (SELECT *, unnest([true, false]) AS is_new, unnest([run_number, run_number + 1]) AS pair FROM kept)
    WINDOW whole AS (PARTITION BY model_name, category, pair),
        so_far AS (PARTITION BY model_name, category, pair ORDER BY predicted)
)
SELECT model_name, max(run_date) AS run_date, category, min(run_date) AS previous_run_date,
    count(*) FILTER (is_new) AS n, count(*) FILTER (NOT is_new) AS n_previous,
    avg(predicted) FILTER (is_new) AS mean_forecast, avg(predicted) FILTER (NOT is_new) AS mean_previous,
    max(distance) AS ks_distance
FROM compared GROUP BY model_name, category, pair HAVING n > 0 AND n_previous > 0
