-- The manifests that are not well-formed, or that list a missing or invalid file.
SELECT *
FROM report_manifests
WHERE manifest_id NOT IN (SELECT manifest_id FROM well_formed_manifests) OR manifest_id IN (
    SELECT manifest_id
    FROM listed_urls
    WHERE url NOT IN (SELECT url FROM report_files)
        OR url IN (SELECT url FROM file_lines WHERE reason IS NOT NULL)
)
