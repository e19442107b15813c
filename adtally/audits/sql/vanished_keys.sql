SELECT c.* EXCLUDE (micros), max(p.import_time) AS latest_pull, count(*) AS pulls_missed
FROM current_users c JOIN (SELECT DISTINCT appKey, date, import_time FROM user_rows) p
    ON p.appKey = c.appKey AND p.date = c.date AND p.import_time > c.import_time
GROUP BY ALL
