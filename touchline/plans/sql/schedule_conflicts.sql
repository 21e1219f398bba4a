WITH appearances AS (
    SELECT *, unnest([h_teamid, v_teamid]) AS team_id, unnest([v_teamid, h_teamid]) AS opponent_id
    FROM (SELECT DISTINCT league_id, season_nb, division, game_season_nb, h_teamid, v_teamid FROM games)
)
SELECT league_id, season_nb, division, game_season_nb, team_id,
    count(*) AS appearances, list_sort(list(DISTINCT opponent_id)) AS opponents
FROM appearances
GROUP BY ALL
HAVING count(*) > 1
