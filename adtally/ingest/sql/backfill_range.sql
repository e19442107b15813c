WITH loads AS (
    SELECT report_name, appKey, mark, greatest(DATE '2024-02-20', earliest) AS first_day, EXISTS (
        FROM spoiled_days s
        WHERE s.report_name = w.report_name AND coalesce(s.appKey = w.appKey, true)
            AND greatest(first_date, '2024-02-20', earliest) <= least(last_date, '2024-02-22')
    ) AS failed
    FROM next_windows w
    WHERE table_name IS NOT NULL
), held AS (
    SELECT *, row_number() OVER (PARTITION BY report_name, fact ORDER BY standing) = 1 AS wins
    FROM all_versions JOIN loads USING (report_name, appKey)
    WHERE NOT fetched OR NOT failed AND date BETWEEN first_day AND '2024-02-22'
), days AS (
    SELECT *, DATE '2024-02-20' + unnest([0, 1, 2]) AS date FROM loads
)
SELECT
    report_name, appKey, date,
    CASE WHEN date < d.first_day THEN 'cut' WHEN d.failed THEN 'failed' ELSE 'done' END AS status,
    count(*) FILTER (fetched) AS rows_imported,
    count(*) FILTER (wins) AS table_rows,
    coalesce(sum(round(revenue * 1e6)::BIGINT) FILTER (wins), 0)::BIGINT AS revenue_micros,
    greatest(
        d.mark, max(max(date) FILTER (fetched)) OVER (PARTITION BY report_name, appKey)
    ) AS mark
FROM days d LEFT JOIN held USING (report_name, appKey, date)
GROUP BY report_name, appKey, date, d.first_day, d.failed, d.mark
