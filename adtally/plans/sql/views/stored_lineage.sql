-- The app, day and time of import of every stored row.
SELECT 'reporting_api' AS report_name, appKey, date, import_time FROM stats_rows
UNION ALL SELECT 'impression_level', appKey, date, import_time FROM impression_rows
UNION ALL SELECT 'user_level', appKey, date, import_time FROM user_rows
