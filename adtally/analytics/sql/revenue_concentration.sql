WITH devices AS (
    SELECT sum(micros)::BIGINT AS value, (
        100 * (row_number() OVER (ORDER BY value DESC, advertising_id) - 1) // count(*) OVER () + 1
    )::INT AS band
    FROM current_users
    WHERE advertising_id <> '00000000-0000-0000-0000-000000000000'
    GROUP BY advertising_id
)
SELECT band, count(*) AS devices, sum(value)::BIGINT AS revenue_micros, min(value) AS min_micros,
    max(value) AS max_micros,
    CASE WHEN sum(sum(value)) OVER () > 0
        THEN sum(sum(value)) OVER (ORDER BY band) / sum(sum(value)) OVER ()
    END AS cumulative_share
FROM devices
GROUP BY band
