SELECT * FROM fetched_stats
