-- The latest accepted capture of each match id that stands for one fixture only, in the history and the captures.
SELECT *, if(match_id IN (SELECT match_id FROM games), 'updated', 'inserted') AS action
FROM captured_matches
SEMI JOIN (
    SELECT match_id
    FROM (SELECT * FROM games UNION ALL BY NAME SELECT * FROM captured_matches)
    GROUP BY match_id
    HAVING count(DISTINCT (league_id, season_nb, division, game_season_nb, h_teamid, v_teamid)) = 1
) USING (match_id)
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY captured_at DESC, capture_id DESC) = 1
