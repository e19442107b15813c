WITH answers AS (
    SELECT *, manifest_id IN (SELECT manifest_id FROM bad_manifests) AS bad
    FROM report_manifests LEFT JOIN (
        SELECT manifest_id, count(*) AS lines FROM fetched_lines GROUP BY ALL
    ) USING (manifest_id)
), grid AS (
    SELECT report_name, appKey, earliest + unnest(range(12))::INT AS date
    FROM next_windows
    WHERE earliest IS NOT NULL
)
SELECT
    report_name, appKey, date, count(manifest_id) AS manifests, count(DISTINCT pulled_at) AS pulls,
    count(*) FILTER (bad) AS bad_manifests, coalesce(sum(lines), 0)::BIGINT AS rows_pulled
FROM grid LEFT JOIN answers USING (report_name, appKey, date)
GROUP BY ALL
