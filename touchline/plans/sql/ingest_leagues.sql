SELECT * FROM requested_matches
