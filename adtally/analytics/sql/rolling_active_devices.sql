WITH visits AS (
    SELECT DISTINCT appKey, advertising_id, date FROM user_rows WHERE advertising_id IS NOT NULL
), calendar AS (
    SELECT appKey, min(date) + unnest(range(max(date) - min(date) + 1))::INT AS date
    FROM visits
    GROUP BY appKey
)
SELECT
    c.appKey, c.date,
    count(DISTINCT advertising_id) FILTER (v.date = c.date) AS devices_1d,
    count(DISTINCT advertising_id) FILTER (c.date - v.date < 7) AS devices_7d,
    count(DISTINCT advertising_id) AS devices_28d,
    if(devices_28d = 0, 0, devices_1d / devices_28d) AS stickiness
FROM calendar c LEFT JOIN visits v ON v.appKey = c.appKey AND c.date - v.date BETWEEN 0 AND 27
GROUP BY c.appKey, c.date
