SELECT store_id, sku_id, sale_date, observed, units AS units_linear, if(observed, units, 0) AS units_zero
FROM gapless
