WITH batches AS (
    SELECT *, date_trunc('week', import_time)::DATE AS load_week, json_array(
        ad_unit, advertising_id, advertising_id_type, user_id, segment, placement, ad_network,
        AB_Testing, appKey, date
    ) AS fact
    FROM user_rows
), steps AS (
    SELECT load_week, appKey, count(*) AS rows_imported,
        count(DISTINCT fact) FILTER (load_week = first_week) AS inserted_keys,
        count(DISTINCT fact) FILTER (load_week > first_week) AS replaced_keys
    FROM (SELECT *, min(load_week) OVER (PARTITION BY fact) AS first_week FROM batches)
    GROUP BY ALL
), held AS (
    SELECT s.*, coalesce(round(revenue * 1e6), 0)::BIGINT AS micros
    FROM steps s JOIN batches b ON b.appKey = s.appKey AND b.load_week <= s.load_week
    QUALIFY row_number() OVER (
        PARTITION BY s.load_week, fact ORDER BY import_time DESC, impressions DESC, revenue DESC
    ) = 1
)
SELECT * EXCLUDE (micros), count(*) AS table_rows, sum(micros)::BIGINT AS revenue_micros
FROM held
GROUP BY ALL
