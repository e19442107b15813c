SELECT table_name, r.* EXCLUDE (manifest_id)
FROM (FROM impression_rows UNION ALL BY NAME FROM fetched_impressions) r
JOIN next_loads USING (appKey)
WHERE report_name = 'impression_level' AND status <> 'unmapped'
    AND (manifest_id IS NULL OR status = 'loaded' AND date BETWEEN start_date AND end_date)
QUALIFY row_number() OVER (
    PARTITION BY
        event_timestamp, advertising_id, advertising_vendor_id, user_id, ad_unit, ad_network,
        instance_name, country, placement, segment, AB_Testing, appKey
    ORDER BY import_time DESC, revenue DESC, facebook_encrypted_cpm DESC, date DESC
) = 1
