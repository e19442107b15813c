-- The newest version of each impression, with its revenue in micros.
SELECT *, coalesce(round(revenue * 1e6), 0)::BIGINT AS micros
FROM impression_rows
QUALIFY row_number() OVER (
    PARTITION BY
        event_timestamp, advertising_id, advertising_vendor_id, user_id, ad_unit, ad_network,
        instance_name, country, placement, segment, AB_Testing, appKey
    ORDER BY import_time DESC, revenue DESC, facebook_encrypted_cpm DESC, date DESC
) = 1
