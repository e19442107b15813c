-- The current rows of all destinations after the run of 2024-03-05.
SELECT report_name, appKey, date, coalesce(round(revenue * 1e6), 0)::BIGINT AS micros
FROM all_versions JOIN next_loads USING (report_name, appKey)
WHERE if(fetched, status = 'loaded' AND date BETWEEN start_date AND end_date, status <> 'unmapped')
QUALIFY row_number() OVER (PARTITION BY report_name, fact ORDER BY standing) = 1
