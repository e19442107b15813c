WITH shared_windows AS (
    SELECT report_name, appKey, greatest(coalesce(shared, end_date), earliest) AS start_date, end_date
    FROM next_windows
    LEFT JOIN (
        SELECT report_name, max(data_date) AS shared FROM import_log GROUP BY ALL
    ) USING (report_name)
    WHERE table_name IS NOT NULL
), judged AS (
    SELECT w.*, EXISTS (
        FROM spoiled_days s
        WHERE s.report_name = w.report_name AND coalesce(s.appKey = w.appKey, true)
            AND greatest(first_date, start_date) <= least(last_date, end_date)
    ) AS failed
    FROM shared_windows w
), merged AS (
    SELECT
        report_name, appKey, date, fetched, coalesce(round(revenue * 1e6), 0)::BIGINT AS micros,
        row_number() OVER (PARTITION BY report_name, fact ORDER BY standing) = 1 AS wins
    FROM all_versions JOIN judged USING (report_name, appKey)
    WHERE NOT fetched OR (NOT failed AND date BETWEEN start_date AND end_date)
), summed AS (
    SELECT
        report_name, appKey, start_date, failed,
        count(*) FILTER (fetched) AS rows_imported,
        max(date) FILTER (fetched) AS data_date,
        start_date - max(date) FILTER (NOT fetched) - 1 AS gap,
        count(*) FILTER (wins) AS table_rows,
        coalesce(sum(micros) FILTER (wins), 0)::BIGINT AS revenue_micros
    FROM judged LEFT JOIN merged USING (report_name, appKey)
    GROUP BY report_name, appKey, start_date, failed
)
SELECT
    report_name, appKey, start_date,
    CASE WHEN failed THEN 'failed' WHEN rows_imported = 0 THEN 'empty' ELSE 'loaded' END AS status,
    rows_imported, data_date, if(gap < 0, 0, gap)::INT AS skipped_days, table_rows, revenue_micros
FROM summed
