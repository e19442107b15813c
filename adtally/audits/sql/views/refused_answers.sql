-- The answers whose body is unusable, with the first reason that applies.
SELECT source, answer_id, CASE
    WHEN coalesce(body, '') = '' THEN 'no_body'
    WHEN NOT json_valid(body) THEN 'not_json'
    WHEN json_exists(try_cast(body AS JSON), '$.code') THEN 'error_code'
    ELSE 'bad_shape'
END AS reason, status_code, first_date, last_date
FROM (
    SELECT 'stats' AS source, response_id AS answer_id, body, status_code,
        start_date AS first_date, end_date AS last_date
    FROM bad_responses
    UNION ALL
    SELECT 'manifest', manifest_id, body, status_code, date, date
    FROM report_manifests ANTI JOIN well_formed_manifests USING (manifest_id)
)
