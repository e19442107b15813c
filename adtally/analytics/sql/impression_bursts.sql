SELECT appKey, advertising_id, event_timestamp::DATE AS event_day, count(*) AS burst_impressions,
    sum(micros)::BIGINT AS burst_micros, min(event_timestamp) AS first_burst_at,
    max(rate) AS peak_rate
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY appKey, advertising_id ORDER BY epoch_us(event_timestamp)
        RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
    ) AS rate
    FROM current_impressions
    WHERE advertising_id IS NOT NULL AND event_timestamp IS NOT NULL
)
WHERE rate >= 10
GROUP BY ALL
