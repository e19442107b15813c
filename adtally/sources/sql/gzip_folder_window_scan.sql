SELECT * REPLACE (
    date_trunc('second', event_timestamp) AS event_timestamp,
    nullif(advertising_id, '') AS advertising_id,
    nullif(advertising_vendor_id, '') AS advertising_vendor_id,
    nullif(user_id, '') AS user_id,
    nullif(ad_unit, '') AS ad_unit,
    nullif(ad_network, '') AS ad_network,
    nullif(instance_name, '') AS instance_name,
    nullif(country, '') AS country,
    nullif(placement, '') AS placement,
    nullif(segment, '') AS segment,
    nullif(AB_Testing, '') AS AB_Testing,
    nullif(facebook_encrypted_cpm, '') AS facebook_encrypted_cpm,
    date_trunc('second', import_time) AS import_time
)
FROM impression_rows
WHERE date BETWEEN '2024-02-17' AND '2024-02-28'
