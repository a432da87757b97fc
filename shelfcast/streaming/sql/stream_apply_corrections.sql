SELECT sale_date, store_id, sku_id, units_sold, net_revenue, price, weather_temp_f, promo_flag,
    change_id, changed_at, voided,
    count(DISTINCT change_id) OVER (PARTITION BY sale_date, store_id, sku_id) AS n_changes
FROM sales_corrections
QUALIFY row_number() OVER (PARTITION BY sale_date, store_id, sku_id ORDER BY changed_at DESC, change_id DESC) = 1
