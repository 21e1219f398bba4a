WITH sides AS (
    SELECT h_teamid AS team_id, match_id, division, game_season_nb, 'home' AS side, v_teamid AS opponent_id,
        h_total_goals AS goals_for, v_total_goals AS goals_against
    FROM games
    UNION ALL
    SELECT v_teamid, match_id, division, game_season_nb, 'visitor', h_teamid, v_total_goals, h_total_goals FROM games
)
SELECT * FROM sides SEMI JOIN asked_teams USING (team_id)
