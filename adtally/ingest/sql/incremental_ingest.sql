SELECT
    report_name, appKey, start_date, end_date, status,
    if(status = 'loaded', size, 0) AS rows_imported,
    if(status = 'loaded', newest, NULL) AS data_date,
    count(micros) AS table_rows,
    coalesce(sum(micros), 0)::BIGINT AS revenue_micros
FROM next_loads LEFT JOIN rows_after_loads USING (report_name, appKey)
GROUP BY ALL
