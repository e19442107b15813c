SELECT * EXCLUDE (micros) FROM current_stats
