SELECT
    date AS data_date, TIMESTAMP '2024-03-05 12:00:00' AS import_date, report_name,
    count(*) AS rows_imported, appKey, table_name, count(DISTINCT fact) AS kept_rows
FROM all_versions v JOIN next_windows USING (report_name, appKey)
WHERE fetched AND date = '2024-03-03' AND table_name IS NOT NULL AND NOT EXISTS (
    FROM spoiled_days s
    WHERE s.report_name = v.report_name AND coalesce(s.appKey = v.appKey, true)
        AND date BETWEEN first_date AND last_date
)
GROUP BY ALL
