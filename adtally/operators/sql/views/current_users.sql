-- The newest version of each user row, with its revenue in micros.
SELECT *, coalesce(round(revenue * 1e6), 0)::BIGINT AS micros
FROM user_rows
QUALIFY row_number() OVER (
    PARTITION BY
        ad_unit, advertising_id, advertising_id_type, user_id, segment, placement, ad_network,
        AB_Testing, appKey, date
    ORDER BY import_time DESC, impressions DESC, revenue DESC
) = 1
