SELECT * REPLACE (
    nullif(ad_unit, '') AS ad_unit,
    nullif(advertising_id, '') AS advertising_id,
    nullif(advertising_id_type, '') AS advertising_id_type,
    nullif(user_id, '') AS user_id,
    nullif(segment, '') AS segment,
    nullif(placement, '') AS placement,
    nullif(ad_network, '') AS ad_network,
    nullif(AB_Testing, '') AS AB_Testing,
    nullif(appKey, '') AS appKey,
    date_trunc('second', import_time) AS import_time
)
FROM user_rows
