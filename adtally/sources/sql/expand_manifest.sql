SELECT * EXCLUDE (status_code) FROM listed_urls
