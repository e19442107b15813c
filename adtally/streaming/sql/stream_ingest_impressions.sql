SELECT table_name, r.* EXCLUDE (micros)
FROM current_impressions r JOIN next_windows USING (appKey)
WHERE report_name = 'impression_level' AND table_name IS NOT NULL
