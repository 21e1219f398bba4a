WITH counted AS (
    SELECT *, CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END AS earned
    FROM board_sides
    WHERE readable AND h_teamid <> v_teamid
    QUALIFY rank() OVER (PARTITION BY game_link ORDER BY captured_at DESC, board_id DESC) = 1
)
SELECT
    league_id, season_nb, division, team_id, count(*) AS played,
    sum(goals_for)::BIGINT AS goals_for, sum(goals_against)::BIGINT AS goals_against, sum(earned)::BIGINT AS points,
    (rank() OVER (
        PARTITION BY league_id, season_nb, division
        ORDER BY sum(earned) DESC, sum(goals_for - goals_against) DESC, sum(goals_for) DESC
    ))::INT AS position
FROM counted
GROUP BY league_id, season_nb, division, team_id
