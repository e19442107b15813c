SELECT appKey, date, appName, instanceName, count(*) AS stale_rows,
    coalesce(sum(impressions), 0) AS stale_impressions, sum(micros)::BIGINT AS stale_micros
FROM (
    FROM current_stats
    WHERE instanceId IS NOT NULL
    QUALIFY import_time < max(import_time) OVER (
        PARTITION BY date, appKey, platform, adUnits, att, idfa, abTest, instanceId, bundleId,
            providerName, countryCode
    )
)
GROUP BY ALL
