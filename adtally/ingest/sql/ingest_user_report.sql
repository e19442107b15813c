SELECT table_name, r.* EXCLUDE (manifest_id)
FROM (FROM user_rows UNION ALL BY NAME FROM fetched_users) r JOIN next_loads USING (appKey)
WHERE report_name = 'user_level' AND status <> 'unmapped'
    AND (manifest_id IS NULL OR status = 'loaded' AND date BETWEEN start_date AND end_date)
QUALIFY row_number() OVER (
    PARTITION BY
        ad_unit, advertising_id, advertising_id_type, user_id, segment, placement, ad_network,
        AB_Testing, appKey, date
    ORDER BY import_time DESC, impressions DESC, revenue DESC
) = 1
