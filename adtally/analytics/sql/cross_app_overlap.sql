WITH members AS (
    SELECT appKey, advertising_id, min(date) AS came, count(*) OVER (PARTITION BY appKey) AS devices
    FROM user_rows
    WHERE advertising_id <> '00000000-0000-0000-0000-000000000000'
    GROUP BY appKey, advertising_id
)
SELECT
    a.appKey AS app_a, b.appKey AS app_b, a.devices AS devices_a, b.devices AS devices_b,
    count(*) AS shared_devices, count(*) / (a.devices + b.devices - count(*)) AS jaccard,
    count(*) FILTER (a.came < b.came) AS a_first, count(*) FILTER (b.came < a.came) AS b_first
FROM members a JOIN members b ON a.advertising_id = b.advertising_id AND a.appKey < b.appKey
GROUP BY a.appKey, b.appKey, a.devices, b.devices
