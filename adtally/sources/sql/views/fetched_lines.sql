-- The data lines of the sound manifests, once per listing.
SELECT *
FROM listed_urls JOIN file_lines USING (url) ANTI JOIN bad_manifests USING (manifest_id)
