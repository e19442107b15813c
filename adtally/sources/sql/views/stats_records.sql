-- The items of every stats body that is a JSON array.
SELECT response_id, pulled_at, unnest(json_extract(try_cast(body AS JSON), '$[*]')) AS record
FROM stats_responses
