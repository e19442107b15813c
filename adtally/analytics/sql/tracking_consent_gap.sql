SELECT appKey, att, idfa, sum(impressions) AS impressions, sum(micros)::BIGINT AS revenue_micros,
    sum(impressions * price) AS expected_micros,
    revenue_micros / nullif(expected_micros, 0) AS price_index
FROM (
    SELECT *, sum(micros) OVER market / sum(impressions) OVER market AS price
    FROM current_stats
    WHERE impressions > 0 AND revenue >= 0
    WINDOW market AS (PARTITION BY appKey, adUnits, countryCode)
)
GROUP BY appKey, att, idfa
