SELECT appKey, advertising_id, (row_number() OVER (
    PARTITION BY appKey, advertising_id ORDER BY event_timestamp
))::INT AS milestone, event_timestamp AS reached_at
FROM current_impressions
WHERE event_timestamp IS NOT NULL AND advertising_id <> '00000000-0000-0000-0000-000000000000'
QUALIFY milestone IN (10, 50, 100)
