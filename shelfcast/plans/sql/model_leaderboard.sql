WITH recent AS (
    SELECT store_id, sku_id, avg(units_sold) AS usual
    FROM fact WHERE sale_date BETWEEN '2024-12-04' AND '2024-12-31' AND units_sold IS NOT NULL GROUP BY ALL
),
errors AS (
    SELECT category, units_sold, unnest(['ARIMA', 'TFT', 'MEAN28']) AS model_name,
        unnest([arima_error, tft_error, abs(usual - units_sold)]) AS abs_error
    FROM head_to_head JOIN recent USING (store_id, sku_id)
),
scores AS (
    SELECT if(grouping(category) = 1, 'OVERALL', category) AS category, model_name, count(*) AS n,
        100 * sum(abs_error) / sum(units_sold) AS wape_pct
    FROM errors GROUP BY model_name, ROLLUP (category)
)
SELECT *, rank() OVER (PARTITION BY category ORDER BY round(wape_pct, 6)) AS place FROM scores
