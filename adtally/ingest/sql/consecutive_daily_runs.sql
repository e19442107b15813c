WITH RECURSIVE user_versions AS (
    FROM all_versions WHERE report_name = 'user_level'
), runs AS (
    SELECT DATE '2024-03-02' AS run_day, appKey, NULL::DATE AS start_date, NULL::DATE AS end_date,
        NULL::VARCHAR AS status, 0::BIGINT AS rows_imported, NULL::DATE AS data_date, mark
    FROM next_windows
    WHERE report_name = 'user_level' AND table_name IS NOT NULL
    UNION ALL
    SELECT today, appKey, first_day, today - 2,
        CASE WHEN failed THEN 'failed' WHEN size = 0 THEN 'empty' ELSE 'loaded' END,
        if(failed, 0, size), if(failed, NULL, newest), if(failed, mark, greatest(mark, newest))
    FROM (
        SELECT appKey, mark, run_day + 1 AS today,
            greatest(coalesce(mark, today - 2), today - 13) AS first_day
        FROM runs
        WHERE run_day < '2024-03-05'
    ) w, LATERAL (
        SELECT count(*) AS size, max(date) AS newest
        FROM user_versions v
        WHERE fetched AND v.appKey = w.appKey AND date BETWEEN first_day AND today - 2
    ), LATERAL (
        SELECT count(*) > 0 AS failed
        FROM spoiled_days s
        WHERE report_name = 'user_level' AND s.appKey = w.appKey
            AND first_date BETWEEN first_day AND today - 2
    )
)
SELECT * EXCLUDE (mark), (
    SELECT count(DISTINCT fact)
    FROM user_versions v LEFT JOIN runs earlier ON earlier.appKey = v.appKey
        AND earlier.status = 'loaded' AND date BETWEEN earlier.start_date AND earlier.end_date
    WHERE v.appKey = r.appKey AND (NOT fetched OR earlier.run_day <= r.run_day)
) AS table_rows
FROM runs r
WHERE status IS NOT NULL
