SELECT *, rank() OVER (market ORDER BY price_micros DESC) AS price_rank,
    impressions / sum(impressions) OVER market AS impression_share
FROM (
    SELECT appKey, adUnits, countryCode, providerName, instanceId, sum(impressions) AS impressions,
        sum(micros)::BIGINT AS revenue_micros,
        floor(sum(micros) / sum(impressions))::BIGINT AS price_micros,
        coalesce(sum(adSourceResponses) / nullif(sum(adSourceChecks), 0), 0) AS fill_rate
    FROM current_stats
    GROUP BY ALL
    HAVING sum(impressions) > 0
)
WINDOW market AS (PARTITION BY appKey, adUnits, countryCode)
