-- Each report and listed app with its destination, mark and window on 2024-03-05.
SELECT
    report_name, report_order, appKey, table_name, mark, earliest,
    greatest(coalesce(mark, DATE '2024-03-03'), earliest) AS start_date,
    DATE '2024-03-03' AS end_date
FROM (
    SELECT DISTINCT
        appKey,
        unnest(['reporting_api', 'impression_level', 'user_level']) AS report_name,
        unnest([1, 2, 3]) AS report_order,
        unnest([NULL, DATE '2024-02-21', DATE '2024-02-21']) AS earliest
    FROM app_list
)
LEFT JOIN app_registry USING (report_name, appKey)
LEFT JOIN (
    SELECT report_name, appKey, max(data_date) AS mark FROM import_log GROUP BY ALL
) USING (report_name, appKey)
