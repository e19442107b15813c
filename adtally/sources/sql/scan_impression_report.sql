SELECT * FROM fetched_impressions WHERE date BETWEEN '2024-02-21' AND '2024-03-04'
