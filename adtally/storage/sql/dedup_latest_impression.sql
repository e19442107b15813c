SELECT * EXCLUDE (micros) FROM current_impressions
