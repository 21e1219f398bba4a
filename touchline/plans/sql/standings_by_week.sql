WITH totals AS (
    SELECT
        league_id, season_nb, division, week AS game_season_nb, team_id,
        sum(if(played.game_season_nb <= week, earned, 0))::BIGINT AS points,
        sum(if(played.game_season_nb <= week, goals_for - goals_against, 0))::BIGINT AS goal_difference,
        sum(if(played.game_season_nb <= week, goals_for, 0))::BIGINT AS goals_for
    FROM result_sides played
    JOIN (SELECT DISTINCT league_id, season_nb, division, game_season_nb AS week FROM result_sides)
        USING (league_id, season_nb, division)
    GROUP BY league_id, season_nb, division, week, team_id
), ranked AS (
    SELECT *, (rank() OVER (
        PARTITION BY league_id, season_nb, division, game_season_nb
        ORDER BY points DESC, goal_difference DESC, goals_for DESC
    ))::INT AS position
    FROM totals
)
SELECT *,
    lag(position) OVER (PARTITION BY league_id, season_nb, division, team_id ORDER BY game_season_nb) - position
        AS places_gained
FROM ranked
