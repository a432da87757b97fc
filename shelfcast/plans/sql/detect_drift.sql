WITH centred AS (
    SELECT store_id, sku_id, sale_date, units, units - avg(units) OVER series AS e,
        floor(3 * sqrt(count(*) OVER series) / 13)::INT AS n_lags
    FROM gapless WINDOW series AS (PARTITION BY store_id, sku_id)
),
variances AS (
    SELECT a.store_id, a.sku_id, sum(a.e * b.e * if(k = 0, 1, 2 * (1 - k / (a.n_lags + 1)))) AS n_times_variance
    FROM (SELECT *, unnest(generate_series(0, n_lags))::INT AS k FROM centred) a
    JOIN centred b ON a.store_id = b.store_id AND a.sku_id = b.sku_id AND a.sale_date - k = b.sale_date
    GROUP BY ALL
),
tests AS (
    SELECT store_id, sku_id, count(*) AS n_days, min(units) < max(units) AS varies, sum(walk * walk) AS walks,
        regr_slope(units, t) AS slope, regr_sxx(units, t) AS sxx, regr_syy(units, t) AS syy
    FROM (
        SELECT *, sum(e) OVER ordered AS walk, row_number() OVER ordered AS t
        FROM centred WINDOW ordered AS (PARTITION BY store_id, sku_id ORDER BY sale_date)
    )
    GROUP BY ALL
)
SELECT store_id, sku_id, n_days, if(varies, walks / n_days / n_times_variance, NULL) AS kpss,
    if(kpss > 0.463, 1, 0)::BIGINT AS d, if(varies, slope, 0) AS drift,
    d = 1 AND abs(drift) > 1.96 * sqrt(greatest(syy - slope * slope * sxx, 0) / (n_days - 2) / sxx) AS has_drift
FROM tests JOIN variances USING (store_id, sku_id)
WHERE n_days >= 28
