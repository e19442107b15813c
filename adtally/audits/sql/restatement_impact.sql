WITH facts AS (
    SELECT appKey, date, ad_network, count(DISTINCT import_time) AS pulls,
        first(figures ORDER BY import_time, impressions DESC, revenue DESC) AS oldest,
        first(figures ORDER BY import_time DESC, impressions DESC, revenue DESC) AS newest
    FROM (
        SELECT *, struct_pack(
            impressions, revenue, micros := coalesce(round(revenue * 1e6), 0)::BIGINT
        ) AS figures
        FROM user_rows
    )
    GROUP BY
        ad_unit, advertising_id, advertising_id_type, user_id, segment, placement, ad_network,
        AB_Testing, appKey, date
)
SELECT
    appKey, date, ad_network, count(*) AS total_keys, count(*) FILTER (pulls > 1) AS repulled_keys,
    count(*) FILTER (oldest IS DISTINCT FROM newest) AS changed_keys,
    sum(oldest.micros)::BIGINT AS first_micros, sum(newest.micros)::BIGINT AS latest_micros,
    sum(abs(newest.micros - oldest.micros))::BIGINT AS absolute_change_micros
FROM facts
GROUP BY ALL
