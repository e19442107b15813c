-- How the load of each report and listed app ends on 2024-03-05.
SELECT
    w.*,
    CASE
        WHEN table_name IS NULL THEN 'unmapped'
        WHEN EXISTS (
            FROM spoiled_days s
            WHERE s.report_name = w.report_name AND coalesce(s.appKey = w.appKey, true)
                AND greatest(first_date, start_date) <= least(last_date, end_date)
        ) THEN 'failed'
        WHEN batch.size = 0 THEN 'empty'
        ELSE 'loaded'
    END AS status,
    batch.size,
    batch.newest
FROM next_windows w, LATERAL (
    SELECT count(*) AS size, max(date) AS newest
    FROM all_versions v
    WHERE fetched AND v.report_name = w.report_name AND v.appKey = w.appKey
        AND date BETWEEN start_date AND end_date
) batch
