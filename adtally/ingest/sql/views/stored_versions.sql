-- The stored rows of all reports. Of a fact's versions, the lowest standing wins.
SELECT 'reporting_api' AS report_name, appKey, date, import_time,
    coalesce(round(revenue * 1e6), 0)::BIGINT AS micros,
    json_array(
        date, appKey, platform, adUnits, att, idfa, abTest, instanceName, instanceId, bundleId,
        appName, providerName, countryCode
    ) AS fact,
    row_number() OVER (
        ORDER BY import_time DESC, revenue DESC, eCPM DESC, impressions DESC, videoCompletions DESC,
            clicks DESC, impressionPerEngagedSessions DESC, adSourceChecks DESC,
            adSourceResponses DESC, adSourceAvailabilityRate DESC, clickThroughRate DESC
    ) AS standing
FROM stats_rows
UNION ALL
SELECT 'impression_level', appKey, date, import_time, coalesce(round(revenue * 1e6), 0)::BIGINT,
    json_array(
        event_timestamp, advertising_id, advertising_vendor_id, user_id, ad_unit, ad_network,
        instance_name, country, placement, segment, AB_Testing, appKey
    ),
    row_number() OVER (
        ORDER BY import_time DESC, revenue DESC, facebook_encrypted_cpm DESC, date DESC
    )
FROM impression_rows
UNION ALL
SELECT 'user_level', appKey, date, import_time, coalesce(round(revenue * 1e6), 0)::BIGINT,
    json_array(
        ad_unit, advertising_id, advertising_id_type, user_id, segment, placement, ad_network,
        AB_Testing, appKey, date
    ),
    row_number() OVER (ORDER BY import_time DESC, impressions DESC, revenue DESC)
FROM user_rows
