SELECT *,
    if(impressions = 0, 0, revenue_micros / 1000 / impressions) AS ecpm,
    coalesce(revenue_micros / nullif(sum(revenue_micros) OVER (PARTITION BY date, appKey), 0), 0)
        AS revenue_share
FROM (
    SELECT date, appKey, ad_network, coalesce(sum(impressions), 0)::BIGINT AS impressions,
        sum(micros)::BIGINT AS revenue_micros
    FROM current_users
    GROUP BY ALL
)
