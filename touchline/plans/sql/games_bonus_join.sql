SELECT *, count(*) AS pairs FROM games JOIN bonus USING (match_id) GROUP BY ALL
