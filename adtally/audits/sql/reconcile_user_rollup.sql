SELECT
    ad_unit, advertising_id, user_id, segment, placement, ad_network, AB_Testing, appKey, date,
    nullif(count(*) FILTER (is_ad), 0) AS impression_count,
    (sum(coalesce(impressions, 0)) FILTER (NOT is_ad))::BIGINT AS user_impressions,
    (sum(micros) FILTER (is_ad))::BIGINT AS impression_micros,
    (sum(micros) FILTER (NOT is_ad))::BIGINT AS user_micros,
    CASE
        WHEN bool_and(is_ad) THEN 'only_impression'
        WHEN bool_and(NOT is_ad) THEN 'only_user'
        ELSE 'count_differs'
    END AS status
FROM (
    SELECT *, true AS is_ad FROM current_impressions
    UNION ALL BY NAME
    SELECT *, false AS is_ad FROM current_users
)
GROUP BY ALL
HAVING impression_count IS DISTINCT FROM user_impressions
