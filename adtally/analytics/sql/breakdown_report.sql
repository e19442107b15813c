WITH sums AS (
    SELECT date, appKey, appName, bundleId, adUnits, countryCode, sum(micros) AS earned,
        earned / 1e6 AS revenue,
        coalesce(sum(COLUMNS([
            'impressions', 'videoCompletions', 'clicks', 'adSourceChecks', 'adSourceResponses'
        ])), 0)
    FROM current_stats
    GROUP BY date, appKey, appName, bundleId, adUnits, countryCode
)
-- One division of whole numbers gives an exact half wherever there is one.
SELECT * EXCLUDE (earned),
    if(impressions = 0, 0, round(earned / (10 * impressions)) / 100) AS eCPM,
    if(impressions = 0, 0, round(10000 * clicks / impressions) / 100) AS clickThroughRate,
    if(adSourceChecks = 0, 0, round(10000 * adSourceResponses / adSourceChecks) / 100)
        AS adSourceAvailabilityRate
FROM sums
