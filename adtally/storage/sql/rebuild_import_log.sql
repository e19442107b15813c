SELECT *, EXISTS (
    FROM import_log l
    WHERE l.report_name = p.report_name AND l.appKey = p.appKey AND l.import_date::DATE = load_day
) AS logged
FROM (
    SELECT report_name, appKey, import_time::DATE AS load_day, max(date) AS data_date,
        max(import_time) AS import_date, count(*) AS rows_imported
    FROM stored_lineage
    GROUP BY ALL
) p
WHERE data_date IS NOT NULL
