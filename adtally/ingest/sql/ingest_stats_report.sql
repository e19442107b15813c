SELECT table_name, r.* EXCLUDE (response_id)
FROM (FROM stats_rows UNION ALL BY NAME FROM fetched_stats) r JOIN next_loads USING (appKey)
WHERE report_name = 'reporting_api' AND status <> 'unmapped'
    AND (response_id IS NULL OR status = 'loaded' AND date BETWEEN start_date AND end_date)
QUALIFY row_number() OVER (
    PARTITION BY
        date, appKey, platform, adUnits, att, idfa, abTest, instanceName, instanceId, bundleId,
        appName, providerName, countryCode
    ORDER BY import_time DESC, revenue DESC, eCPM DESC, impressions DESC, videoCompletions DESC,
        clicks DESC, impressionPerEngagedSessions DESC, adSourceChecks DESC,
        adSourceResponses DESC, adSourceAvailabilityRate DESC, clickThroughRate DESC
) = 1
