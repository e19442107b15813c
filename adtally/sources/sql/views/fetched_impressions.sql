-- The typed rows of the sound impression manifests.
SELECT
    manifest_id,
    try_cast(fields[list_position(names, 'event_timestamp')] AS TIMESTAMP) AS event_timestamp,
    fields[list_position(names, 'advertising_id')] AS advertising_id,
    fields[list_position(names, 'advertising_vendor_id')] AS advertising_vendor_id,
    fields[list_position(names, 'user_id')] AS user_id,
    fields[list_position(names, 'ad_unit')] AS ad_unit,
    fields[list_position(names, 'ad_network')] AS ad_network,
    fields[list_position(names, 'instance_name')] AS instance_name,
    fields[list_position(names, 'country')] AS country,
    fields[list_position(names, 'placement')] AS placement,
    fields[list_position(names, 'segment')] AS segment,
    fields[list_position(names, 'AB_Testing')] AS AB_Testing,
    try_cast(fields[list_position(names, 'revenue')] AS DOUBLE) AS revenue,
    fields[list_position(names, 'facebook_encrypted_cpm')] AS facebook_encrypted_cpm,
    appKey,
    date,
    pulled_at AS import_time
FROM fetched_lines
WHERE report_name = 'impression_level'
