SELECT table_name, r.* EXCLUDE (manifest_id)
FROM (FROM user_rows UNION ALL BY NAME FROM fetched_users) r JOIN next_windows USING (appKey)
WHERE report_name = 'user_level' AND table_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY
        ad_unit, advertising_id, advertising_id_type, user_id, segment, placement, ad_network,
        AB_Testing, appKey, date
    ORDER BY import_time DESC, impressions DESC, revenue DESC
) = 1
