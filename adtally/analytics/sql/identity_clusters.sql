WITH RECURSIVE named AS (
    SELECT DISTINCT [
        'ad:' || nullif(nullif(advertising_id, ''), '00000000-0000-0000-0000-000000000000'),
        'vendor:'
            || nullif(nullif(advertising_vendor_id, ''), '00000000-0000-0000-0000-000000000000'),
        'user:' || nullif(nullif(user_id, ''), 'guest')
    ] AS ids
    FROM impression_rows
), links AS (
    SELECT DISTINCT a, b
    FROM (SELECT a, unnest(ids) AS b FROM (SELECT ids, unnest(ids) AS a FROM named))
    WHERE a IS NOT NULL AND b IS NOT NULL
), connected(a, b) AS (
    FROM links
    UNION
    SELECT c.a, l.b FROM connected c JOIN links l ON l.a = c.b
)
SELECT a AS identifier, min(b) AS cluster_id, count(*) AS cluster_size FROM connected GROUP BY a
