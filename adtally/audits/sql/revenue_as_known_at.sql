WITH states AS (
    SELECT *, coalesce(round(revenue * 1e6), 0)::BIGINT AS micros
    FROM (
        SELECT *, unnest(['2024-02-01', '2024-02-15', '2024-03-01'])::TIMESTAMP AS known_at
        FROM impression_rows
    )
    WHERE import_time <= known_at
    QUALIFY row_number() OVER (
        PARTITION BY known_at,
            event_timestamp, advertising_id, advertising_vendor_id, user_id, ad_unit, ad_network,
            instance_name, country, placement, segment, AB_Testing, appKey
        ORDER BY import_time DESC, revenue DESC, facebook_encrypted_cpm DESC, date DESC
    ) = 1
)
SELECT s.*, coalesce(ads, 0) - impressions AS later_impressions,
    coalesce(earned, 0) - revenue_micros AS later_micros
FROM (
    SELECT known_at, appKey, date, count(*) AS impressions, sum(micros)::BIGINT AS revenue_micros
    FROM states
    GROUP BY ALL
) s LEFT JOIN (
    SELECT appKey, date, count(*) AS ads, sum(micros)::BIGINT AS earned
    FROM current_impressions
    GROUP BY ALL
) USING (appKey, date)
