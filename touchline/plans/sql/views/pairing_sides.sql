SELECT *, CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END AS earned
FROM (
    SELECT league_id, season_nb, division, team_id, opponent_id, side, max(goals_for) AS goals_for,
        max(goals_against) AS goals_against
    FROM result_sides
    GROUP BY league_id, season_nb, division, team_id, opponent_id, side
)
