WITH marked AS (
    SELECT *, import_time::DATE = DATE '2024-03-01' AS undone FROM stored_versions
), ranked AS (
    SELECT
        *,
        min(standing) OVER versions AS old_winner,
        min(standing) FILTER (NOT undone) OVER versions AS new_winner
    FROM marked
    WINDOW versions AS (PARTITION BY report_name, fact)
)
SELECT
    report_name, appKey, date,
    count(*) FILTER (standing = old_winner) AS rows_before,
    count(*) FILTER (standing = new_winner) AS rows_after,
    count(*) FILTER (new_winner IS NULL) AS removed,
    count(*) FILTER (standing <> old_winner) AS restored,
    coalesce(sum(micros) FILTER (standing = old_winner), 0)::BIGINT AS micros_before,
    coalesce(sum(micros) FILTER (standing = new_winner), 0)::BIGINT AS micros_after,
    mark
FROM ranked
LEFT JOIN (
    SELECT report_name, appKey, max(data_date) AS mark
    FROM import_log
    WHERE import_date::DATE <> DATE '2024-03-01'
    GROUP BY ALL
) USING (report_name, appKey)
WHERE standing IN (old_winner, new_winner)
GROUP BY report_name, appKey, date, mark
