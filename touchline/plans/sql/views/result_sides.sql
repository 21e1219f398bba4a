-- Both sides of each fixture of two different teams, with each side's greatest goals.
WITH fixtures AS (
    SELECT league_id, season_nb, division, game_season_nb, h_teamid, v_teamid,
        max(h_total_goals) AS h_goals, max(v_total_goals) AS v_goals
    FROM games WHERE h_teamid <> v_teamid GROUP BY ALL
), sides AS (
    SELECT league_id, season_nb, division, game_season_nb, 'home' AS side,
        h_teamid AS team_id, v_teamid AS opponent_id, h_goals AS goals_for, v_goals AS goals_against
    FROM fixtures
    UNION ALL
    SELECT league_id, season_nb, division, game_season_nb, 'visitor', v_teamid, h_teamid, v_goals, h_goals FROM fixtures
)
SELECT *, CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END AS earned
FROM sides
