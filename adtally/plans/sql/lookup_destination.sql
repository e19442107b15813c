WITH held AS (
    SELECT 'reporting_api' AS report_name, appKey, date, micros FROM current_stats
    UNION ALL SELECT 'impression_level', appKey, date, micros FROM current_impressions
    UNION ALL SELECT 'user_level', appKey, date, micros FROM current_users
)
SELECT
    report_name, appKey, table_name,
    CASE
        WHEN report_order IS NULL THEN 'unlisted'
        WHEN table_name IS NULL THEN 'unmapped'
        ELSE 'routed'
    END AS routing,
    max(date) AS newest_date, count(micros) AS row_count,
    coalesce(sum(micros), 0)::BIGINT AS revenue_micros
FROM next_windows FULL JOIN held USING (report_name, appKey)
GROUP BY ALL
