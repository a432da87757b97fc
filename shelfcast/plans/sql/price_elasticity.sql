WITH centred AS (
    SELECT *, ln(price) - avg(ln(price)) OVER series AS x, ln(units_sold) - avg(ln(units_sold)) OVER series AS y,
        min(price) OVER series < max(price) OVER series AS varies
    FROM fact WHERE units_sold > 0 AND price > 0
    WINDOW series AS (PARTITION BY store_id, sku_id)
)
SELECT sku_id, count(*) AS n_rows, count(DISTINCT store_id) AS n_stores,
    if(bool_or(varies), sum(x * y) / sum(x * x), NULL) AS elasticity,
    avg(100 * (1 - price / regular_price)) FILTER (regular_price > 0) AS mean_discount_pct
FROM centred GROUP BY ALL
