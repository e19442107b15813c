SELECT
    ad_unit, advertising_id,
    if(advertising_vendor_id IS NULL, 'gaid', 'idfa') AS advertising_id_type,
    user_id, segment, placement, ad_network, AB_Testing, count(*) AS impressions,
    sum(micros) FILTER (revenue IS NOT NULL) / 1e6 AS revenue,
    appKey, date, max(import_time) AS import_time
FROM current_impressions
GROUP BY ALL
