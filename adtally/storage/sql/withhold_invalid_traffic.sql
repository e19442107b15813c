WITH rulings AS (
    SELECT advertising_id, verdict
    FROM device_reviews
    WHERE verdict IN ('valid', 'invalid')
        AND advertising_id <> '00000000-0000-0000-0000-000000000000'
    QUALIFY row_number() OVER (
        PARTITION BY advertising_id ORDER BY reviewed_at DESC, review_id DESC
    ) = 1
), judged AS (
    SELECT *, coalesce(verdict = 'invalid', false) AS withheld
    FROM (
        SELECT 'impression_level' AS report_name, appKey, date, ad_network, advertising_id, micros
        FROM current_impressions
        UNION ALL
        SELECT 'user_level', appKey, date, ad_network, advertising_id, micros FROM current_users
    )
    LEFT JOIN rulings USING (advertising_id)
)
SELECT
    report_name, appKey, date, ad_network,
    count(*) FILTER (NOT withheld) AS kept_rows,
    coalesce(sum(micros) FILTER (NOT withheld), 0)::BIGINT AS kept_micros,
    count(*) FILTER (withheld) AS withheld_rows,
    coalesce(sum(micros) FILTER (withheld), 0)::BIGINT AS withheld_micros,
    count(DISTINCT advertising_id) FILTER (withheld) AS withheld_devices
FROM judged
GROUP BY report_name, appKey, date, ad_network
