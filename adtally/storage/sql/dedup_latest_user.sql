SELECT * EXCLUDE (micros) FROM current_users
