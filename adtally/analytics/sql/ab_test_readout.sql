WITH devices AS (
    SELECT appKey, if(max(AB_Testing) = 'A', sum(micros), NULL) AS a,
        if(min(AB_Testing) = 'B', sum(micros), NULL) AS b
    FROM current_users
    WHERE AB_Testing IN ('A', 'B') AND advertising_id <> '00000000-0000-0000-0000-000000000000'
    GROUP BY appKey, advertising_id
)
SELECT appKey, count(a) AS devices_a, count(b) AS devices_b,
    count(*) - devices_a - devices_b AS mixed_devices, avg(a) AS mean_a, avg(b) AS mean_b,
    sqrt(var_samp(a) / devices_a + var_samp(b) / devices_b) AS std_error,
    (mean_b - mean_a) / nullif(std_error, 0) AS t_value
FROM devices
GROUP BY appKey
