SELECT
    appKey, table_name, coalesce(size, 0) AS rows_imported, data_date,
    coalesce(kept, 0) AS kept_rows, coalesce(earned, 0)::BIGINT AS revenue_micros,
    sum(coalesce(kept, 0)) OVER (PARTITION BY table_name)::BIGINT AS table_rows
FROM next_windows
LEFT JOIN (
    SELECT appKey, count(*) AS size, max(date) AS data_date FROM stats_rows GROUP BY ALL
) USING (appKey)
LEFT JOIN (
    SELECT appKey, count(*) AS kept, sum(micros) AS earned FROM current_stats GROUP BY ALL
) USING (appKey)
WHERE report_name = 'reporting_api' AND table_name IS NOT NULL
