SELECT
    advertising_id, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
    count(DISTINCT appKey) AS apps, count(DISTINCT date) AS active_days, count(*) AS impressions,
    sum(micros)::BIGINT AS revenue_micros,
    first(ad_network ORDER BY network_micros DESC, ad_network)
        FILTER (ad_network IS NOT NULL) AS top_network,
    first(country ORDER BY event_timestamp DESC, country)
        FILTER (country IS NOT NULL AND event_timestamp IS NOT NULL) AS last_country
FROM (
    SELECT *, sum(micros) OVER (PARTITION BY advertising_id, ad_network) AS network_micros
    FROM current_impressions
    WHERE advertising_id IS NOT NULL
)
GROUP BY ALL
