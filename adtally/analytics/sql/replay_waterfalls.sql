WITH bids AS (
    SELECT
        request_id, appKey, ad_unit, country, offer.ad_network, offer.instance_name,
        max(offer.bid_micros) AS bid
    FROM (SELECT *, unnest(offers) AS offer FROM ad_requests)
    WHERE offer.bid_micros > 0
    GROUP BY ALL
), winners AS (
    SELECT request_id, bid AS paid
    FROM bids JOIN waterfall_lines USING (appKey, ad_unit, country, ad_network, instance_name)
    WHERE bid >= coalesce(floor_micros, 0)
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY position, ad_network, instance_name
    ) = 1
)
SELECT
    appKey, ad_unit, country, count(*) AS requests, count(paid) AS filled,
    coalesce(sum(paid), 0)::BIGINT AS earned_micros,
    coalesce(sum(best), 0)::BIGINT AS best_bid_micros
FROM ad_requests
LEFT JOIN winners USING (request_id)
LEFT JOIN (SELECT request_id, max(bid) AS best FROM bids GROUP BY ALL) USING (request_id)
GROUP BY ALL
