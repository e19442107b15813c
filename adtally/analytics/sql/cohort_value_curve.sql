WITH visits AS (
    SELECT *, min(date) OVER (PARTITION BY appKey, advertising_id) AS cohort_date,
        max(date) OVER (PARTITION BY appKey) AS last_date
    FROM current_users
    WHERE advertising_id <> '00000000-0000-0000-0000-000000000000'
)
SELECT
    appKey, cohort_date, age_days, count(DISTINCT advertising_id) AS cohort_size,
    count(DISTINCT advertising_id) FILTER (date = cohort_date + age_days) AS active_devices,
    active_devices / cohort_size AS retention,
    sum(if(date <= cohort_date + age_days, micros, 0))::BIGINT AS cumulative_micros,
    cumulative_micros / cohort_size AS micros_per_device
FROM (SELECT *, unnest(range(last_date - cohort_date + 1))::INT AS age_days FROM visits)
GROUP BY appKey, cohort_date, age_days
