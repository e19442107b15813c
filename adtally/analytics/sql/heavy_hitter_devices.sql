SELECT appKey, advertising_id, (sum(count(*)) OVER (PARTITION BY appKey))::BIGINT AS app_rows,
    count(*) AS estimated_rows
FROM impression_rows
WHERE advertising_id IS NOT NULL
GROUP BY appKey, advertising_id
QUALIFY estimated_rows * 500 >= app_rows
