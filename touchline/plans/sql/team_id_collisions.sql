SELECT
    team_id, count(DISTINCT (league_id, season_nb, division)) AS divisions,
    min(division) AS first_division, max(division) AS last_division,
    count(DISTINCT (league_id, season_nb, division, game_season_nb, h_teamid, v_teamid)) AS fixtures
FROM (SELECT *, unnest([h_teamid, v_teamid]) AS team_id FROM games)
GROUP BY team_id
HAVING divisions > 1
