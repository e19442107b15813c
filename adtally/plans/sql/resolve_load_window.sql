SELECT
    report_name, appKey, table_name, mark, report_mark, newest_stored, start_date, end_date,
    greatest(end_date - start_date + 1, 0)::INT AS days,
    (start_date - coalesce(mark, end_date))::INT AS days_cut,
    mark IS NOT NULL AND (newest_stored IS NULL OR newest_stored < mark) AS mark_ahead
FROM next_windows
LEFT JOIN (
    SELECT report_name, max(data_date) AS report_mark FROM import_log GROUP BY ALL
) USING (report_name)
LEFT JOIN (
    SELECT report_name, appKey, max(date) AS newest_stored FROM stored_lineage GROUP BY ALL
) USING (report_name, appKey)
