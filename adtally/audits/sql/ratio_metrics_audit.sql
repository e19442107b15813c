SELECT
    date, appKey, platform, adUnits, att, idfa, abTest, instanceName, instanceId, bundleId,
    appName, providerName, countryCode, metric, stored_value,
    if(below = 0, 0, above / below) AS expected_value
FROM (
    SELECT *,
        unnest(['eCPM', 'clickThroughRate', 'adSourceAvailabilityRate']) AS metric,
        unnest([eCPM, clickThroughRate, adSourceAvailabilityRate]) AS stored_value,
        unnest([1000 * revenue, 100 * clicks, 100 * adSourceResponses]) AS above,
        unnest([impressions, impressions, adSourceChecks]) AS below
    FROM current_stats
)
WHERE above IS NOT NULL AND below IS NOT NULL
    AND (stored_value IS NULL OR abs(stored_value - expected_value) > 0.0050001)
