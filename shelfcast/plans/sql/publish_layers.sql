WITH editions AS (FROM (VALUES (1::BIGINT, DATE '2025-01-15'), (2, DATE '9999-12-31')) AS e(edition, until)),
facts AS (FROM editions JOIN fact ON loaded_at < until),
best_skus AS (
    SELECT edition, sku_id, sum(net_revenue) AS revenue,
        rank() OVER (PARTITION BY edition ORDER BY revenue DESC NULLS LAST) AS revenue_rank,
        row_number() OVER (PARTITION BY edition ORDER BY revenue DESC NULLS LAST, sku_id) AS place
    FROM facts WHERE sale_year = 2024 GROUP BY edition, sku_id QUALIFY revenue_rank <= 200
),
best_stores AS (
    SELECT edition, store_id FROM facts WHERE sale_year = 2024 GROUP BY edition, store_id
    QUALIFY row_number() OVER (PARTITION BY edition ORDER BY sum(net_revenue) DESC NULLS LAST, store_id) <= 30
),
selected AS (
    FROM facts SEMI JOIN best_stores USING (edition, store_id)
    SEMI JOIN (FROM best_skus WHERE place <= 100) USING (edition, sku_id)
),
trained AS (FROM selected WHERE sale_year BETWEEN 2020 AND 2024),
shown(edition, table_name, sale_date) AS (
    SELECT edition, 'raw.sales_facts_raw', sale_date FROM editions JOIN sales_facts_raw ON loaded_at < until
    UNION ALL SELECT edition, 'raw.stores', NULL FROM editions, stores
    UNION ALL SELECT edition, 'raw.skus', NULL FROM editions, skus
    UNION ALL SELECT edition, 'curated.fact_sales_daily', sale_date FROM facts
    UNION ALL SELECT edition, 'ml.top_skus', NULL FROM best_skus
    UNION ALL SELECT edition, 'ml.arima_training_data', sale_date
        FROM facts SEMI JOIN best_skus USING (edition, sku_id) WHERE sale_year BETWEEN 2020 AND 2024
    UNION ALL SELECT edition, 'ml.tft_training_data', sale_date FROM trained
    UNION ALL SELECT edition, 'ml.tft_prediction_request', sale_date
        FROM selected SEMI JOIN trained USING (edition, store_id, sku_id)
        WHERE sale_date BETWEEN '2024-07-05' AND '2025-01-28'
    UNION ALL SELECT edition, 'forecast.latest_predictions', day FROM (
        SELECT DISTINCT edition, store_id, sku_id, sale_date, try_strptime(sale_date, '%Y-%m-%d')::DATE AS day
        FROM editions JOIN tft_feed ON run_date < until QUALIFY run_date = max(run_date) OVER (PARTITION BY edition)
    ) WHERE strftime(day, '%Y-%m-%d') = sale_date
)
SELECT edition, table_name, count(shown.edition) AS n_rows, min(sale_date) AS first_date, max(sale_date) AS last_date
FROM (
    SELECT edition, unnest([
        'raw.sales_facts_raw', 'raw.stores', 'raw.skus', 'curated.fact_sales_daily', 'ml.top_skus',
        'ml.arima_training_data', 'ml.tft_training_data', 'ml.tft_prediction_request', 'forecast.latest_predictions'
    ]) AS table_name FROM editions
)
LEFT JOIN shown USING (edition, table_name)
GROUP BY edition, table_name
