SELECT
    appKey, date, count(*) AS table_rows, sum(micros)::BIGINT AS revenue_micros,
    (status = 'loaded')::BIGINT AS new_log_entries,
    if(status = 'loaded', size, 0) AS rows_imported,
    if(status = 'loaded', greatest(mark, newest), mark) AS mark
FROM rows_after_loads JOIN next_loads USING (report_name, appKey)
WHERE report_name = 'impression_level'
GROUP BY ALL
