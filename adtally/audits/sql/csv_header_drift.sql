WITH layouts AS (
    SELECT report_name, lines[1] AS header, count(*) AS files,
        sum(len([l FOR l IN lines[2:] IF l <> '']))::BIGINT AS data_lines
    FROM (SELECT DISTINCT report_name, url FROM listed_urls)
    JOIN (SELECT url, string_split_regex(body, '\r?\n') AS lines FROM report_files) USING (url)
    WHERE lines[1] <> ''
    GROUP BY ALL
), headers(report_name, declared) AS (
    VALUES ('impression_level', [
        'event_timestamp', 'advertising_id', 'advertising_vendor_id', 'user_id', 'ad_unit',
        'ad_network', 'instance_name', 'country', 'placement', 'segment', 'AB_Testing', 'revenue',
        'facebook_encrypted_cpm'
    ]), ('user_level', [
        'ad_unit', 'advertising_id', 'advertising_id_type', 'user_id', 'segment', 'placement',
        'ad_network', 'AB_Testing', 'impressions', 'revenue'
    ])
), compared AS (
    SELECT *, string_split(header, ',') AS names FROM layouts JOIN headers USING (report_name)
), placed AS (
    SELECT *, [list_position(names, n) FOR n IN declared IF n IN names] AS places FROM compared
)
SELECT
    report_name, header, files, data_lines,
    coalesce(array_to_string([n FOR n IN declared IF n NOT IN names], ','), '') AS missing_columns,
    coalesce(array_to_string([n FOR n IN names IF n NOT IN declared], ','), '') AS extra_columns,
    places <> list_sort(places) AS reordered
FROM placed
