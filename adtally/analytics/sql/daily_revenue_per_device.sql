SELECT
    appKey, date, count(DISTINCT advertising_id) AS devices,
    count(DISTINCT advertising_id) FILTER (date = first_date) AS new_devices,
    coalesce(sum(impressions), 0)::BIGINT AS impressions, sum(micros)::BIGINT AS revenue_micros,
    revenue_micros / devices AS micros_per_device,
    sum(if(advertising_id = '00000000-0000-0000-0000-000000000000', micros, 0))::BIGINT
        AS zero_id_micros
FROM (
    SELECT *, min(date) OVER (PARTITION BY appKey, advertising_id) AS first_date
    FROM current_users
    WHERE advertising_id IS NOT NULL
)
GROUP BY appKey, date
