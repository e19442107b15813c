WITH earlier AS (
    SELECT * FROM impression_rows WHERE import_time < '2024-03-01'
    QUALIFY row_number() OVER (
        PARTITION BY
            event_timestamp, advertising_id, advertising_vendor_id, user_id, ad_unit, ad_network,
            instance_name, country, placement, segment, AB_Testing, appKey
        ORDER BY import_time DESC, revenue DESC, facebook_encrypted_cpm DESC, date DESC
    ) = 1
), moves AS (
    SELECT n.appKey, o.date AS was, n.date AS now, n.import_time >= '2024-03-01' AS fresh, micros
    FROM current_impressions n LEFT JOIN earlier o ON json_array(
        n.event_timestamp, n.advertising_id, n.advertising_vendor_id, n.user_id, n.ad_unit,
        n.ad_network, n.instance_name, n.country, n.placement, n.segment, n.AB_Testing, n.appKey
    ) = json_array(
        o.event_timestamp, o.advertising_id, o.advertising_vendor_id, o.user_id, o.ad_unit,
        o.ad_network, o.instance_name, o.country, o.placement, o.segment, o.AB_Testing, o.appKey
    )
)
SELECT
    appKey, date,
    count(*) FILTER (was = date) AS rows_before,
    count(*) FILTER (was IS NULL) AS inserted,
    count(*) FILTER (now = was AND fresh) AS replaced,
    count(*) FILTER (was <> date) AS moved_in,
    count(*) FILTER (now <> date) AS moved_out,
    count(*) FILTER (now = date) AS rows_after,
    sum(if(now = date, micros, 0))::BIGINT AS revenue_micros
FROM (SELECT *, unnest(list_distinct([was, now])) AS date FROM moves)
WHERE date IS NOT NULL
GROUP BY ALL
