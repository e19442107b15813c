-- Each record with each item of its data array, or once with null if it has none.
SELECT response_id, pulled_at, record, unnest(if(len(items) > 0, items, [NULL])) AS element
FROM (SELECT *, json_extract(record, '$.data[*]') AS items FROM stats_records)
