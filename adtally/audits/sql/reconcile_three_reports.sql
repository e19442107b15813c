WITH all_rows AS (
    SELECT appKey, date, providerName AS name, coalesce(impressions, 0) AS s_ads, micros AS s
    FROM current_stats
    UNION ALL BY NAME
    SELECT appKey, date, ad_network AS name, 1 AS i_ads, micros AS i FROM current_impressions
    UNION ALL BY NAME
    SELECT appKey, date, ad_network AS name, coalesce(impressions, 0) AS u_ads, micros AS u
    FROM current_users
)
SELECT
    appKey, date, lower(regexp_replace(name, '[^A-Za-z0-9]', '', 'g')) AS network,
    sum(s_ads) AS stats_impressions, sum(i_ads)::BIGINT AS impression_count,
    sum(u_ads)::BIGINT AS user_impressions, sum(s)::BIGINT AS stats_micros,
    sum(i)::BIGINT AS impression_micros, sum(u)::BIGINT AS user_micros,
    CASE
        WHEN sum(s) + sum(i) + sum(u) IS NULL THEN 'missing'
        WHEN 20 * (greatest(sum(s), sum(i), sum(u)) - least(sum(s), sum(i), sum(u)))
            > greatest(20 * 10000, sum(s), sum(i), sum(u)) THEN 'differs'
        ELSE 'agrees'
    END AS status
FROM all_rows
GROUP BY ALL
