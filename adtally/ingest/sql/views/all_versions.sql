-- Stored and fetched rows of all reports. Of a fact's versions, the lowest standing wins.
SELECT 'reporting_api' AS report_name, appKey, date, revenue, response_id IS NOT NULL AS fetched,
    json_array(
        date, appKey, platform, adUnits, att, idfa, abTest, instanceName, instanceId, bundleId,
        appName, providerName, countryCode
    ) AS fact,
    rank() OVER (
        ORDER BY import_time DESC, revenue DESC, eCPM DESC, impressions DESC, videoCompletions DESC,
            clicks DESC, impressionPerEngagedSessions DESC, adSourceChecks DESC,
            adSourceResponses DESC, adSourceAvailabilityRate DESC, clickThroughRate DESC
    ) AS standing
FROM (FROM stats_rows UNION ALL BY NAME FROM fetched_stats)
UNION ALL
SELECT 'impression_level', appKey, date, revenue, manifest_id IS NOT NULL,
    json_array(
        event_timestamp, advertising_id, advertising_vendor_id, user_id, ad_unit, ad_network,
        instance_name, country, placement, segment, AB_Testing, appKey
    ),
    rank() OVER (ORDER BY import_time DESC, revenue DESC, facebook_encrypted_cpm DESC, date DESC)
FROM (FROM impression_rows UNION ALL BY NAME FROM fetched_impressions)
UNION ALL
SELECT 'user_level', appKey, date, revenue, manifest_id IS NOT NULL,
    json_array(
        ad_unit, advertising_id, advertising_id_type, user_id, segment, placement, ad_network,
        AB_Testing, appKey, date
    ),
    rank() OVER (ORDER BY import_time DESC, impressions DESC, revenue DESC)
FROM (FROM user_rows UNION ALL BY NAME FROM fetched_users)
