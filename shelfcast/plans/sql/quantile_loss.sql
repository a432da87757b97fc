SELECT run_date, quantile_level, count(*) AS n,
    avg((units_sold - predicted) * (quantile_level - if(units_sold < predicted, 1, 0))) AS pinball_loss,
    avg(if(units_sold <= predicted, 1, 0)) AS share_at_or_below
FROM quantiles JOIN fact USING (store_id, sku_id, sale_date)
WHERE sale_date - run_date BETWEEN 0 AND 27 AND units_sold IS NOT NULL
GROUP BY ALL
