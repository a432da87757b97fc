WITH observations AS (
    FROM (
        SELECT category, sale_year < 2025 AS in_baseline, unnest(['price', 'weather_temp_f', 'promo_flag']) AS feature,
            unnest([price::DOUBLE, weather_temp_f, promo_flag::DOUBLE]) AS x
        FROM (FROM training UNION ALL FROM holdout)
    )
    WHERE isfinite(x)
),
deciles AS (
    SELECT category, feature, [ordered[(k * len(ordered) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT category, feature, list(x ORDER BY x) AS ordered FROM observations WHERE in_baseline GROUP BY ALL)
),
bins AS (
    SELECT o.category, o.feature, len([cut FOR cut IN cuts IF cut < x]) AS bin,
        count(*) FILTER (in_baseline) AS n_then, count(*) FILTER (NOT in_baseline) AS n_now
    FROM observations o JOIN deciles d ON o.feature = d.feature AND o.category IS NOT DISTINCT FROM d.category
    GROUP BY 1, 2, 3
),
shares AS (
    SELECT *, greatest(n_then / sum(n_then) OVER whole, 0.0001) AS b,
        greatest(n_now / nullif(sum(n_now) OVER whole, 0), 0.0001) AS c
    FROM bins WINDOW whole AS (PARTITION BY category, feature)
)
SELECT category, feature, sum(n_then)::BIGINT AS n_baseline, sum(n_now)::BIGINT AS n_current,
    sum((c - b) * ln(c / b)) AS psi
FROM shares GROUP BY ALL HAVING n_current > 0
