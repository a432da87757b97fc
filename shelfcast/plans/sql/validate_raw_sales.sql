WITH checked AS (
    SELECT *,
        CASE
            WHEN store_id NOT IN (SELECT store_id FROM stores) THEN 'unknown_store'
            WHEN sku_id NOT IN (SELECT sku_id FROM skus) THEN 'unknown_sku'
            WHEN units_sold IS NULL THEN 'missing_units'
            WHEN row_number() OVER (
                PARTITION BY store_id, sku_id, sale_date, units_sold IS NULL
                ORDER BY loaded_at DESC, units_sold DESC, net_revenue DESC NULLS LAST, price DESC NULLS LAST,
                    weather_temp_f DESC NULLS LAST, promo_flag DESC NULLS LAST
            ) = 1 THEN 'accepted'
            ELSE 'superseded'
        END AS outcome
    FROM sales_facts_raw
)
SELECT date_trunc('month', sale_date)::DATE AS month_start, outcome, count(*) AS n_rows,
    sum(units_sold)::BIGINT AS units_sold, sum(net_revenue)::DECIMAL(28, 4) AS net_revenue
FROM checked GROUP BY ALL
