-- The ranges of days that bad answers spoil. A null app means every app.
SELECT 'reporting_api' AS report_name, NULL::VARCHAR AS appKey,
    start_date AS first_date, end_date AS last_date
FROM bad_responses
UNION ALL
SELECT report_name, appKey, date, date FROM bad_manifests WHERE report_name <> 'reporting_api'
