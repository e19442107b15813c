WITH facts AS (
    SELECT *, json_array(
        date, appKey, platform, adUnits, att, idfa, abTest, instanceName, instanceId, bundleId,
        appName, providerName, countryCode
    ) AS fact, [
        revenue, eCPM, impressions, videoCompletions, clicks, impressionPerEngagedSessions,
        adSourceChecks, adSourceResponses, adSourceAvailabilityRate, clickThroughRate
    ] AS figures
    FROM stats_rows
), pulls AS (
    FROM facts QUALIFY row_number() OVER (
        PARTITION BY fact, import_time
        ORDER BY revenue DESC, eCPM DESC, impressions DESC, videoCompletions DESC, clicks DESC,
            impressionPerEngagedSessions DESC, adSourceChecks DESC, adSourceResponses DESC,
            adSourceAvailabilityRate DESC, clickThroughRate DESC
    ) = 1
), changes AS (
    FROM pulls
    QUALIFY figures IS DISTINCT FROM lag(figures) OVER (PARTITION BY fact ORDER BY import_time)
)
SELECT * EXCLUDE (import_time, fact, figures), (row_number() OVER w)::INT AS version,
    import_time AS valid_from, lead(import_time) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY fact ORDER BY import_time)
