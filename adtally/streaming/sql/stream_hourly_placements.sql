SELECT appKey, ad_unit, placement, date_trunc('hour', event_timestamp) AS hour_start,
    count(*) AS impressions,
    count(*) FILTER (advertising_id = '00000000-0000-0000-0000-000000000000') AS zero_id_impressions
FROM current_impressions
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
