WITH cells AS (
    SELECT 'stats_rows' AS table_name, *
    FROM (UNPIVOT (SELECT json_array(COLUMNS(*)) FROM stats_rows) ON COLUMNS(*))
    UNION ALL
    SELECT 'impression_rows', *
    FROM (UNPIVOT (SELECT json_array(COLUMNS(*)) FROM impression_rows) ON COLUMNS(*))
    UNION ALL
    SELECT 'user_rows', *
    FROM (UNPIVOT (SELECT json_array(COLUMNS(*)) FROM user_rows) ON COLUMNS(*))
), counted AS (
    SELECT table_name, name, if(value = '[-0.0]', '0.0', value ->> 0) AS text, count(*) AS times,
        name NOT IN (
            'date', 'import_time', 'event_timestamp', 'revenue', 'eCPM', 'impressions',
            'videoCompletions', 'clicks', 'impressionPerEngagedSessions', 'adSourceChecks',
            'adSourceResponses', 'adSourceAvailabilityRate', 'clickThroughRate'
        ) AS is_text
    FROM cells
    GROUP BY ALL
)
SELECT
    table_name, name AS column_name, sum(times)::BIGINT AS total_rows,
    sum(if(text IS NULL, times, 0))::BIGINT AS null_rows, count(text) AS distinct_values,
    max(if(text IS NULL, 0, times)) AS top_value_rows,
    (sum(if(text = '', times, 0)) FILTER (is_text))::BIGINT AS empty_rows,
    (max(length(text)) FILTER (is_text))::INT AS max_length
FROM counted
GROUP BY ALL
