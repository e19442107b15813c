WITH daily AS (
    SELECT appKey, providerName, date, sum(micros) AS earned
    FROM current_stats
    WHERE date IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT appKey, providerName, min(date) + unnest(range(max(date) - min(date) + 1))::INT AS date
    FROM daily
    GROUP BY appKey, providerName
)
SELECT
    c.appKey, c.providerName, c.date, bool_or(d.date = c.date) AS has_data,
    sum(if(d.date = c.date, earned, 0))::BIGINT AS revenue_micros,
    sum(if(c.date - d.date < 7, earned, 0))::BIGINT AS week_micros,
    sum(if(c.date - d.date BETWEEN 7 AND 13, earned, 0))::BIGINT AS prior_week_micros,
    if(prior_week_micros > 0, (week_micros - prior_week_micros) / prior_week_micros, NULL)
        AS growth,
    sum(if(d.date >= date_trunc('month', c.date), earned, 0))::BIGINT AS month_micros
FROM calendar c JOIN daily d
    ON d.appKey = c.appKey AND d.providerName IS NOT DISTINCT FROM c.providerName
    AND d.date <= c.date
GROUP BY c.appKey, c.providerName, c.date
