SELECT appKey, ad_unit, depth, count(*) AS impressions, count(revenue) AS priced,
    sum(micros)::BIGINT AS revenue_micros,
    if(priced = 0, 0, revenue_micros / 1000 / priced) AS ecpm,
    (sum(sum(micros)) OVER (PARTITION BY appKey, ad_unit ORDER BY depth DESC))::BIGINT
        - revenue_micros AS deeper_micros
FROM (
    SELECT *, rank() OVER (
        PARTITION BY appKey, advertising_id, ad_unit, event_timestamp::DATE ORDER BY event_timestamp
    ) AS depth
    FROM current_impressions
    WHERE event_timestamp IS NOT NULL AND advertising_id <> '00000000-0000-0000-0000-000000000000'
)
GROUP BY appKey, ad_unit, depth
