SELECT
    url, count(manifest_id) AS listings, count(DISTINCT manifest_id) AS manifests,
    min(manifest_id) AS first_manifest_id, fetched_at,
    CASE WHEN fetched_at IS NULL THEN 'missing' WHEN listings = 0 THEN 'orphan' ELSE 'ok' END
        AS state
FROM listed_urls FULL JOIN report_files USING (url)
GROUP BY url, fetched_at
