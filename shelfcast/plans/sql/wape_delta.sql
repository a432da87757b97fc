SELECT if(grouping(category) = 1, 'OVERALL', category) AS category,
    count(DISTINCT (store_id, sku_id)) AS n_series,
    100 * sum(arima_error) / sum(units_sold) AS arima_wape, 100 * sum(tft_error) / sum(units_sold) AS tft_wape,
    tft_wape - arima_wape AS delta_pp, -100 * delta_pp / nullif(arima_wape, 0) AS relative_reduction_pct
FROM head_to_head GROUP BY ROLLUP (category) HAVING count(*) > 0
