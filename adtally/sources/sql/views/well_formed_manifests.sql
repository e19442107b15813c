-- The manifests that are an object with no code key and a list of URLs, with that list.
SELECT * EXCLUDE (body, parsed), json_extract_string(parsed, '$.urls[*]') AS urls
FROM (SELECT *, try_cast(body AS JSON) AS parsed FROM report_manifests)
WHERE json_type(parsed, '$.urls') = 'ARRAY'
    AND NOT json_exists(parsed, '$.code')
    AND list_has_all(['VARCHAR'], json_type(parsed, '$.urls[*]'))
