SELECT * FROM clean_matches
