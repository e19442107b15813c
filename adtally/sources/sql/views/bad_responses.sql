-- The stats responses whose body is not an array of well-typed records.
SELECT *
FROM stats_responses
WHERE json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'ARRAY' OR response_id IN (
    SELECT response_id
    FROM stats_elements
    WHERE json_type(record) <> 'OBJECT'
        OR json_type(element) <> 'OBJECT'
        OR json_type(record, 'data') NOT IN ('ARRAY', 'NULL')
        OR (record ->> 'date') IS DISTINCT FROM try_cast(record ->> 'date' AS DATE)::VARCHAR
        OR json_type(record, 'instanceId') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'NULL')
        OR json_type(element, 'countryCode') NOT IN ('VARCHAR', 'NULL')
        OR NOT list_has_all(['VARCHAR', 'NULL'], json_type(record, [
            'appKey', 'platform', 'adUnits', 'att', 'idfa', 'abTest', 'instanceName', 'bundleId',
            'appName', 'providerName'
        ]))
        OR NOT list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], json_type(element, [
            'revenue', 'eCPM', 'impressions', 'videoCompletions', 'clicks',
            'impressionPerEngagedSessions', 'adSourceChecks', 'adSourceResponses',
            'adSourceAvailabilityRate', 'clickThroughRate'
        ]))
)
