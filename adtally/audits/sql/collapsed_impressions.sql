WITH variants AS (
    SELECT *, count(*) AS copies FROM impression_rows GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY import_time,
            event_timestamp, advertising_id, advertising_vendor_id, user_id, ad_unit, ad_network,
            instance_name, country, placement, segment, AB_Testing, appKey
        ORDER BY revenue DESC
    ) > 1 AS lost
    FROM variants
)
SELECT
    appKey, ad_network, sum(copies)::BIGINT AS total_rows, sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (lost) AS conflicting_rows,
    coalesce(sum(round(revenue * 1e6)::BIGINT) FILTER (lost), 0)::BIGINT AS lost_micros
FROM ranked
GROUP BY ALL
