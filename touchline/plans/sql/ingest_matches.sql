SELECT * EXCLUDE (captured_at) FROM captured_matches
