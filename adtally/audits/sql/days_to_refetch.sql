WITH newest AS (
    FROM report_manifests
    WHERE report_name IN ('impression_level', 'user_level')
    QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY report_name, appKey, date)
), faults AS (
    SELECT answer_id AS manifest_id, reason FROM refused_answers WHERE source = 'manifest'
    UNION ALL
    SELECT manifest_id, 'missing_file' FROM listed_urls ANTI JOIN report_files USING (url)
    UNION ALL
    SELECT manifest_id, reason FROM listed_urls JOIN file_lines USING (url) WHERE reason IS NOT NULL
)
SELECT report_name, appKey, date, pulled_at,
    string_agg(DISTINCT reason, ',' ORDER BY reason) AS reasons,
    (date - DATE '2024-02-21')::INT AS days_left
FROM newest JOIN faults USING (manifest_id)
GROUP BY ALL
