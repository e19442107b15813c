WITH facts AS (
    SELECT report_name, appKey, count(*) FILTER (fetched) AS offered,
        arg_min(date, standing) AS now, arg_min(date, standing) FILTER (NOT fetched) AS was,
        min(standing) < min(standing) FILTER (NOT fetched) AS outranked,
        arg_min(micros, standing) - coalesce(arg_min(micros, standing) FILTER (NOT fetched), 0)
            AS change
    FROM (SELECT *, coalesce(round(revenue * 1e6), 0)::BIGINT AS micros FROM all_versions)
    JOIN next_loads USING (report_name, appKey)
    WHERE status = 'loaded' AND (NOT fetched OR date BETWEEN start_date AND end_date)
    GROUP BY report_name, appKey, fact
    HAVING offered > 0
)
SELECT
    report_name, appKey, date,
    sum(if(now = date, offered, 0))::BIGINT AS rows_imported,
    count(*) FILTER (was IS NULL) AS inserted,
    count(*) FILTER (now = date AND was IS NOT NULL) AS matched,
    count(*) FILTER (now = was AND outranked) AS replaced,
    count(*) FILTER (was <> date) AS moved_in,
    count(*) FILTER (now <> date) AS moved_out,
    sum(if(now = date, change, 0))::BIGINT AS change_micros
FROM (SELECT *, unnest(list_distinct([was, now])) AS date FROM facts)
WHERE date IS NOT NULL
GROUP BY ALL
