WITH medians AS (
    SELECT *, list(units) OVER nearby AS around, median(units) OVER nearby AS local_median
    FROM daily
    WINDOW nearby AS (
        PARTITION BY store_id, sku_id ORDER BY sale_date
        RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 14 DAY FOLLOWING
    )
)
SELECT store_id, sku_id, sale_date, units, local_median,
    spread > 0 AND abs(units - local_median) > 3 * 1.4826 * spread AS is_outlier,
    if(is_outlier, local_median, units) AS cleaned
FROM (SELECT *, list_median([abs(x - local_median) FOR x IN around]) AS spread FROM medians)
