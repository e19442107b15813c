WITH prices AS (
    SELECT appKey, providerName, adUnits, date,
        floor(sum(micros) / sum(impressions))::BIGINT AS price_micros
    FROM current_stats
    WHERE date IS NOT NULL
    GROUP BY ALL
    HAVING sum(impressions) > 0
)
SELECT *, abs(price_micros - median_micros) > 5 * greatest(mad_micros, 1) AS anomaly
FROM (
    SELECT p.*, median(h.price_micros::DOUBLE) AS median_micros,
        mad(h.price_micros::DOUBLE) AS mad_micros
    FROM prices p JOIN prices h ON h.appKey = p.appKey AND p.date - h.date BETWEEN 1 AND 14
        AND h.providerName IS NOT DISTINCT FROM p.providerName
        AND h.adUnits IS NOT DISTINCT FROM p.adUnits
    GROUP BY ALL
    HAVING count(*) >= 7
)
