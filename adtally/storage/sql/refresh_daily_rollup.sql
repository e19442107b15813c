WITH earlier AS (
    SELECT *, coalesce(round(revenue * 1e6), 0)::BIGINT AS micros_before
    FROM stats_rows
    WHERE import_time < '2024-03-01'
    QUALIFY row_number() OVER (
        PARTITION BY
            date, appKey, platform, adUnits, att, idfa, abTest, instanceName, instanceId, bundleId,
            appName, providerName, countryCode
        ORDER BY import_time DESC, revenue DESC, eCPM DESC, impressions DESC, videoCompletions DESC,
            clicks DESC, impressionPerEngagedSessions DESC, adSourceChecks DESC,
            adSourceResponses DESC, adSourceAvailabilityRate DESC, clickThroughRate DESC
    ) = 1
)
SELECT
    date, appKey, providerName,
    coalesce(sum(impressions) FILTER (micros IS NOT NULL), 0) AS impressions,
    sum(micros)::BIGINT AS revenue_micros,
    sum(micros_before)::BIGINT AS previous_micros,
    max(max(import_time)) OVER (PARTITION BY date, appKey) >= '2024-03-01' AS refreshed
FROM (FROM current_stats UNION ALL BY NAME FROM earlier)
GROUP BY date, appKey, providerName
