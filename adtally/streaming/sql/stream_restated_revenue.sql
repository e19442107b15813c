SELECT appKey, date, ad_unit, count(*) AS row_count,
    coalesce(sum(impressions), 0)::BIGINT AS impressions, sum(micros)::BIGINT AS revenue_micros,
    max(import_time) AS last_import_time
FROM current_users
GROUP BY ALL
