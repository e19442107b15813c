WITH faults AS (
    SELECT
        manifest_id,
        min(url) FILTER (url NOT IN (SELECT url FROM report_files)) AS missing_url,
        min(url) FILTER (url IN (SELECT url FROM file_lines WHERE reason IS NOT NULL)) AS bad_url
    FROM listed_urls
    GROUP BY manifest_id
), answers AS (
    SELECT
        report_name, appKey AS app, date AS first_date, date AS last_date,
        manifest_id AS answer_id, status_code, body, missing_url, bad_url
    FROM bad_manifests LEFT JOIN faults USING (manifest_id)
    WHERE report_name <> 'reporting_api'
    UNION ALL
    SELECT 'reporting_api', NULL, start_date, end_date, response_id, status_code, body, NULL, NULL
    FROM bad_responses
)
SELECT
    report_name, appKey, answer_id, status_code,
    CASE
        WHEN missing_url IS NOT NULL THEN 'missing_file'
        WHEN bad_url IS NOT NULL THEN 'bad_file'
        ELSE 'bad_answer'
    END AS cause,
    regexp_replace(coalesce(missing_url, bad_url), '\?[^ "]*', '', 'g') AS file_url,
    regexp_replace(body, '\?[^ "]*', '', 'g') AS answer_body,
    CASE WHEN json_type(try_cast(body AS JSON), '$.message') = 'VARCHAR' THEN
        regexp_replace(try_cast(body AS JSON) ->> '$.message', '\?[^ "]*', '', 'g')
    END AS error_message
FROM next_windows JOIN answers USING (report_name)
WHERE table_name IS NOT NULL AND coalesce(app = appKey, true)
    AND greatest(first_date, start_date) <= least(last_date, end_date)
