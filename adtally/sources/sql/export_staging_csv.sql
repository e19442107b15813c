SELECT * REPLACE (
    nullif(appKey, '') AS appKey,
    nullif(platform, '') AS platform,
    nullif(adUnits, '') AS adUnits,
    nullif(att, '') AS att,
    nullif(idfa, '') AS idfa,
    nullif(abTest, '') AS abTest,
    nullif(instanceName, '') AS instanceName,
    nullif(instanceId, '') AS instanceId,
    nullif(bundleId, '') AS bundleId,
    nullif(appName, '') AS appName,
    nullif(providerName, '') AS providerName,
    nullif(countryCode, '') AS countryCode,
    date_trunc('second', import_time) AS import_time
)
FROM stats_rows
