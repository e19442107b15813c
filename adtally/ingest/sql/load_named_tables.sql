WITH routes AS (
    SELECT unnest([1, 2]) AS load_no, report_name, appKey, table_name
    FROM next_windows
    WHERE table_name IS NOT NULL
), loaded AS (
    SELECT *
    FROM stored_versions JOIN routes USING (report_name, appKey)
    WHERE load_no = 2 OR import_time < TIMESTAMP '2024-03-01'
    QUALIFY row_number() OVER (PARTITION BY load_no, report_name, fact ORDER BY standing) = 1
)
SELECT
    load_no, report_name, table_name, date, count(micros) AS table_rows,
    count(DISTINCT appKey) AS apps, coalesce(sum(micros), 0)::BIGINT AS revenue_micros
FROM (SELECT DISTINCT load_no, report_name, table_name FROM routes)
LEFT JOIN loaded USING (load_no, report_name, table_name)
GROUP BY ALL
