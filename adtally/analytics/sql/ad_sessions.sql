WITH gaps AS (
    SELECT *, event_timestamp > lag(event_timestamp) OVER device + INTERVAL 30 MINUTE AS opens
    FROM current_impressions
    WHERE advertising_id IS NOT NULL AND event_timestamp IS NOT NULL
    WINDOW device AS (PARTITION BY appKey, advertising_id ORDER BY event_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY appKey, advertising_id ORDER BY event_timestamp
    ) AS session
    FROM gaps
)
SELECT appKey, advertising_id, min(event_timestamp) AS session_start,
    max(event_timestamp) AS session_end, count(*) AS impressions,
    count(DISTINCT ad_network) AS networks, sum(micros)::BIGINT AS revenue_micros
FROM numbered
GROUP BY appKey, advertising_id, session
