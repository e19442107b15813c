WITH shifted AS (
    SELECT *, date_trunc('week', date)::DATE + shift AS week_start
    FROM (SELECT *, unnest([0, 7]) AS shift FROM current_stats WHERE date IS NOT NULL)
), cells AS (
    SELECT appKey, providerName, countryCode, week_start,
        sum(if(shift = 0, micros, 0))::BIGINT AS r, sum(if(shift = 7, micros, 0))::BIGINT AS r0,
        coalesce(sum(impressions) FILTER (shift = 0), 0) AS i,
        coalesce(sum(impressions) FILTER (shift = 7), 0) AS i0
    FROM shifted
    GROUP BY ALL
)
SELECT appKey, providerName, countryCode, week_start, r AS revenue_micros, r - r0 AS change_micros,
    if(i > 0 AND i0 > 0, (i - i0) * r0 / i0, r - r0) AS volume_effect,
    if(i > 0 AND i0 > 0, (r * i0 - r0 * i) / i0, 0) AS price_effect
FROM cells SEMI JOIN (
    SELECT appKey, week_start FROM shifted GROUP BY ALL HAVING count(DISTINCT shift) = 2
) USING (appKey, week_start)
