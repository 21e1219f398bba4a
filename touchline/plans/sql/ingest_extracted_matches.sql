SELECT * FROM extracted_matches
