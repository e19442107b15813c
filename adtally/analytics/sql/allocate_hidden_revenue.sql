WITH unpriced AS (
    SELECT *, count(*) OVER pool AS shares, row_number() OVER (
        pool ORDER BY event_timestamp NULLS FIRST, advertising_id NULLS FIRST,
            advertising_vendor_id NULLS FIRST, user_id NULLS FIRST, ad_unit NULLS FIRST,
            instance_name NULLS FIRST, country NULLS FIRST, placement NULLS FIRST,
            segment NULLS FIRST, AB_Testing NULLS FIRST
    ) AS place
    FROM (
        SELECT *, sum(micros) OVER (PARTITION BY appKey, date, ad_network) AS priced
        FROM current_impressions
    )
    WHERE revenue IS NULL
    WINDOW pool AS (PARTITION BY appKey, date, ad_network)
), funded AS (
    SELECT *, greatest(0, (
        SELECT sum(u.micros)
        FROM current_users u
        WHERE u.appKey = i.appKey AND u.date = i.date
            AND u.ad_network IS NOT DISTINCT FROM i.ad_network
    ) - priced) AS remainder
    FROM unpriced i
)
SELECT
    event_timestamp, advertising_id, advertising_vendor_id, user_id, ad_unit, ad_network,
    instance_name, country, placement, segment, AB_Testing, appKey, date,
    (remainder // shares + (place <= remainder % shares)::INT)::BIGINT AS allocated_micros
FROM funded
