WITH objects AS (
    SELECT response_id, pulled_at, 'record' AS level, record AS object FROM stats_records
    UNION ALL
    SELECT response_id, pulled_at, 'data', element FROM stats_elements
), members AS (
    SELECT *, unnest(list_distinct(json_keys(object))) AS field
    FROM objects
    WHERE json_type(object) = 'OBJECT'
), typed AS (
    SELECT *, lower(json_type(object, '/' || field)) AS kind FROM members
)
SELECT
    level, field,
    CASE
        WHEN kind = 'varchar' THEN 'string'
        WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
        ELSE kind
    END AS json_type,
    count(*) AS occurrences, count(DISTINCT response_id) AS responses,
    min(pulled_at) AS first_pulled_at,
    if(level = 'record', field IN (
        'date', 'appKey', 'platform', 'adUnits', 'att', 'idfa', 'abTest', 'instanceName',
        'instanceId', 'bundleId', 'appName', 'providerName', 'data'
    ), field IN (
        'revenue', 'eCPM', 'impressions', 'videoCompletions', 'clicks',
        'impressionPerEngagedSessions', 'adSourceChecks', 'adSourceResponses',
        'adSourceAvailabilityRate', 'clickThroughRate', 'countryCode'
    )) AS known
FROM typed
GROUP BY ALL
