SELECT
    manifest_id, count(url) AS expected_files, count(fetched_at) AS arrived_files,
    if(arrived_files = expected_files, greatest(pulled_at, max(fetched_at)), NULL) AS completed_at,
    CASE
        WHEN completed_at IS NULL THEN 'incomplete'
        WHEN completed_at > pulled_at + INTERVAL 10 MINUTE THEN 'late'
        ELSE 'on_time'
    END AS status
FROM well_formed_manifests
LEFT JOIN (SELECT DISTINCT manifest_id, url FROM listed_urls) USING (manifest_id)
LEFT JOIN report_files USING (url)
GROUP BY manifest_id, pulled_at
