-- The typed rows of the sound user manifests.
SELECT
    manifest_id,
    fields[list_position(names, 'ad_unit')] AS ad_unit,
    fields[list_position(names, 'advertising_id')] AS advertising_id,
    fields[list_position(names, 'advertising_id_type')] AS advertising_id_type,
    fields[list_position(names, 'user_id')] AS user_id,
    fields[list_position(names, 'segment')] AS segment,
    fields[list_position(names, 'placement')] AS placement,
    fields[list_position(names, 'ad_network')] AS ad_network,
    fields[list_position(names, 'AB_Testing')] AS AB_Testing,
    try_cast(fields[list_position(names, 'impressions')] AS BIGINT) AS impressions,
    try_cast(fields[list_position(names, 'revenue')] AS DOUBLE) AS revenue,
    appKey,
    date,
    pulled_at AS import_time
FROM fetched_lines
WHERE report_name = 'user_level'
