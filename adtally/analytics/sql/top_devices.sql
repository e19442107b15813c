SELECT appKey, (row_number() OVER best)::INT AS device_rank, advertising_id, impressions,
    revenue_micros,
    if(app_micros > 0, sum(revenue_micros) OVER best / app_micros, NULL) AS cumulative_share
FROM (
    SELECT appKey, advertising_id, coalesce(sum(impressions), 0)::BIGINT AS impressions,
        sum(micros)::BIGINT AS revenue_micros,
        sum(sum(micros)) OVER (PARTITION BY appKey) AS app_micros
    FROM current_users
    WHERE advertising_id IS NOT NULL
    GROUP BY appKey, advertising_id
)
WINDOW best AS (PARTITION BY appKey ORDER BY revenue_micros DESC, advertising_id)
QUALIFY device_rank <= 100
