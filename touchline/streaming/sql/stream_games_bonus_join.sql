SELECT * FROM (SELECT DISTINCT * FROM games) JOIN (SELECT DISTINCT * FROM bonus) USING (match_id)
