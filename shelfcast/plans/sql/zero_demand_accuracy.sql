SELECT model_name, category,
    count(*) FILTER (predicted < 0.5 AND units_sold = 0) AS true_zero,
    count(*) FILTER (predicted < 0.5 AND units_sold > 0) AS false_zero,
    count(*) FILTER (predicted >= 0.5 AND units_sold = 0) AS missed_zero,
    count(*) FILTER (predicted >= 0.5 AND units_sold > 0) AS true_sale,
    true_zero / nullif(true_zero + false_zero, 0) AS zero_precision,
    true_zero / nullif(true_zero + missed_zero, 0) AS zero_recall
FROM holdout_forecasts JOIN holdout USING (store_id, sku_id, sale_date)
WHERE units_sold >= 0
GROUP BY model_name, category
