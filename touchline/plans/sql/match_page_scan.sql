SELECT DISTINCT * EXCLUDE (html), strlen(html) AS n_bytes, sha256(html) AS sha256 FROM match_pages
