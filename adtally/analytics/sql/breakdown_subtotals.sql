SELECT *,
    if(checks = 0, 0, responses / checks) AS fill_rate,
    if(responses = 0, 0, impressions / responses) AS show_rate,
    if(impressions = 0, 0, revenue_micros / 1000 / impressions) AS ecpm
FROM (
    SELECT grouping(appKey, providerName, adUnits, countryCode)::INT AS level,
        appKey, providerName, adUnits, countryCode, sum(micros)::BIGINT AS revenue_micros,
        coalesce(sum(adSourceChecks), 0) AS checks,
        coalesce(sum(adSourceResponses), 0) AS responses,
        coalesce(sum(impressions), 0) AS impressions,
        coalesce(sum(videoCompletions), 0) AS completions, coalesce(sum(clicks), 0) AS clicks
    FROM current_stats
    GROUP BY CUBE (appKey, providerName, adUnits, countryCode)
    HAVING count(*) > 0
)
