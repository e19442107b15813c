WITH ads AS (
    SELECT appKey, (min(import_time)::DATE - event_timestamp::DATE)::INT AS lag_days,
        bool_or(date <> event_timestamp::DATE) AS elsewhere
    FROM impression_rows
    WHERE event_timestamp IS NOT NULL
    GROUP BY
        event_timestamp, advertising_id, advertising_vendor_id, user_id, ad_unit, ad_network,
        instance_name, country, placement, segment, AB_Testing, appKey
)
SELECT appKey, lag_days, count(*) AS impressions, count(*) FILTER (elsewhere) AS misdated,
    sum(count(*)) OVER (PARTITION BY appKey ORDER BY lag_days)
        / sum(count(*)) OVER (PARTITION BY appKey) AS cumulative_share
FROM ads
GROUP BY appKey, lag_days
