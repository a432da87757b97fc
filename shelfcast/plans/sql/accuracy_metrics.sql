WITH pairs AS (
    SELECT *, predicted - units_sold AS e
    FROM forecasts JOIN fact USING (store_id, sku_id, sale_date)
    WHERE sale_date - run_date BETWEEN 0 AND 27 AND units_sold >= 0
)
SELECT model_name, run_date, category, count(*) AS n, 100 * sum(abs(e)) / nullif(sum(units_sold), 0) AS wape_pct,
    100 * avg(abs(e) / nullif(units_sold, 0)) AS mape_pct,
    100 * avg(if(e = 0, 0, 2 * abs(e) / (units_sold + abs(predicted)))) AS smape_pct,
    sqrt(avg(e * e)) AS rmse, avg(e) AS bias
FROM pairs GROUP BY ALL
