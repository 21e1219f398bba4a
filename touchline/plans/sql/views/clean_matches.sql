-- Match ids with exactly one distinct row in each history table.
SELECT *
FROM (SELECT DISTINCT * FROM games) JOIN (SELECT DISTINCT * FROM bonus) USING (match_id)
QUALIFY count(*) OVER (PARTITION BY match_id) = 1
