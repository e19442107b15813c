-- Every data line with its header's names, its fields and what is wrong with it, if anything.
WITH split AS (
    SELECT url, string_split_regex(body, '\r?\n') AS lines FROM report_files
), numbered AS (
    SELECT url, string_split(lines[1], ',') AS names,
        generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM split
    WHERE lines[1] <> ''
), cut AS (
    SELECT *, [
        nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS fields
    FROM numbered
    WHERE line_no > 1 AND line <> ''
), picked AS (
    SELECT *,
        fields[list_position(names, 'event_timestamp')] AS shown,
        fields[list_position(names, 'revenue')] AS paid,
        fields[list_position(names, 'impressions')] AS ads
    FROM cut
)
SELECT url, line_no, line, names, fields, CASE
    WHEN NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
        OR len(fields) <> len(names) THEN 'malformed'
    WHEN shown IS DISTINCT FROM strftime(try_cast(shown AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
        OR NOT regexp_full_match(paid, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        OR paid IS NOT NULL AND NOT coalesce(isfinite(try_cast(paid AS DOUBLE)), false)
        OR NOT regexp_full_match(ads, '[+-]?\d+')
        OR ads IS NOT NULL AND try_cast(ads AS BIGINT) IS NULL THEN 'bad_value'
END AS reason
FROM picked
UNION ALL BY NAME
SELECT url, 1 AS line_no, 'no_header' AS reason FROM split WHERE coalesce(lines[1], '') = ''
