WITH expected AS (
    SELECT report_name, appKey, earliest,
        first_day + unnest(range(end_date - first_day + 1))::INT AS date
    FROM next_windows
    JOIN (SELECT appKey, min(date) AS first_day FROM stored_lineage GROUP BY ALL) USING (appKey)
), missing AS (
    SELECT *,
        date - (row_number() OVER (PARTITION BY report_name, appKey ORDER BY date))::INT AS gap
    FROM expected ANTI JOIN stored_lineage USING (report_name, appKey, date)
)
SELECT report_name, appKey, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS days,
    (count(*) FILTER (earliest IS NULL OR date >= earliest))::INT AS recoverable_days
FROM missing
GROUP BY report_name, appKey, gap
