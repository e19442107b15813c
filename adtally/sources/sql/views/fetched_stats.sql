-- The flat rows of the sound stats responses.
SELECT
    response_id,
    try_cast(record ->> 'date' AS DATE) AS date,
    nullif(record ->> 'appKey', '') AS appKey,
    nullif(record ->> 'platform', '') AS platform,
    nullif(record ->> 'adUnits', '') AS adUnits,
    nullif(record ->> 'att', '') AS att,
    nullif(record ->> 'idfa', '') AS idfa,
    nullif(record ->> 'abTest', '') AS abTest,
    nullif(record ->> 'instanceName', '') AS instanceName,
    nullif(record ->> 'instanceId', '') AS instanceId,
    nullif(record ->> 'bundleId', '') AS bundleId,
    nullif(record ->> 'appName', '') AS appName,
    nullif(record ->> 'providerName', '') AS providerName,
    try_cast(element ->> 'revenue' AS DOUBLE) AS revenue,
    try_cast(element ->> 'eCPM' AS DOUBLE) AS eCPM,
    try_cast(element ->> 'impressions' AS DOUBLE) AS impressions,
    try_cast(element ->> 'videoCompletions' AS DOUBLE) AS videoCompletions,
    try_cast(element ->> 'clicks' AS DOUBLE) AS clicks,
    try_cast(element ->> 'impressionPerEngagedSessions' AS DOUBLE) AS impressionPerEngagedSessions,
    try_cast(element ->> 'adSourceChecks' AS DOUBLE) AS adSourceChecks,
    try_cast(element ->> 'adSourceResponses' AS DOUBLE) AS adSourceResponses,
    try_cast(element ->> 'adSourceAvailabilityRate' AS DOUBLE) AS adSourceAvailabilityRate,
    try_cast(element ->> 'clickThroughRate' AS DOUBLE) AS clickThroughRate,
    nullif(element ->> 'countryCode', '') AS countryCode,
    pulled_at AS import_time
FROM stats_elements ANTI JOIN bad_responses USING (response_id)
