SELECT appKey, date, country, count(*) AS row_count,
    coalesce(sum(impressions), 0)::BIGINT AS impressions, sum(micros)::BIGINT AS revenue_micros
FROM (
    SELECT *, (
        SELECT first(country ORDER BY event_timestamp DESC, country)
        FROM impression_rows i
        WHERE i.appKey = u.appKey AND i.advertising_id = u.advertising_id
            AND i.advertising_id <> '00000000-0000-0000-0000-000000000000'
            AND country IS NOT NULL AND event_timestamp::DATE <= u.date
    ) AS country
    FROM current_users u
)
GROUP BY ALL
