-- One row for each time that a well-formed manifest lists a URL.
SELECT * EXCLUDE (urls), (generate_subscripts(urls, 1) - 1)::INT AS position, unnest(urls) AS url
FROM well_formed_manifests
