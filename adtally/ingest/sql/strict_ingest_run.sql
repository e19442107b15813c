WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY report_order, appKey)::INT AS load_order FROM next_loads
), ended AS (
    SELECT * REPLACE (
        CASE sign(load_order - min(load_order) FILTER (status IN ('failed', 'unmapped')) OVER ())
            WHEN 0 THEN 'failed' WHEN 1 THEN 'skipped' ELSE status
        END AS status
    )
    FROM ordered
)
SELECT
    load_order, report_name, appKey, status,
    if(status = 'loaded', size, 0) AS rows_imported,
    if(status = 'loaded', greatest(mark, newest), mark) AS mark,
    count(DISTINCT fact) FILTER (if(
        fetched, status = 'loaded' AND date BETWEEN start_date AND end_date, table_name IS NOT NULL
    )) AS table_rows
FROM ended LEFT JOIN all_versions USING (report_name, appKey)
GROUP BY ALL
