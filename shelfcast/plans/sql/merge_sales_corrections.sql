SELECT * EXCLUDE (loaded_at), NULL::BIGINT AS change_id
FROM sales_facts_raw ANTI JOIN sales_corrections USING (sale_date, store_id, sku_id)
UNION ALL
SELECT sale_date, store_id, sku_id, units_sold, net_revenue, price, weather_temp_f, promo_flag, change_id
FROM sales_corrections
QUALIFY NOT voided
    AND row_number() OVER (PARTITION BY sale_date, store_id, sku_id ORDER BY changed_at DESC, change_id DESC) = 1
