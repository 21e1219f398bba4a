WITH expectations AS (
    SELECT league_id, season_nb, division, own.team_id, own.earned,
        avg(CASE WHEN own.goals_for > other.goals_for THEN 3 WHEN own.goals_for = other.goals_for THEN 1 ELSE 0 END)
            AS expected
    FROM result_sides own
    JOIN result_sides other USING (league_id, season_nb, division, game_season_nb)
    WHERE (own.team_id, own.opponent_id, own.side) <> (other.team_id, other.opponent_id, other.side)
    GROUP BY league_id, season_nb, division, game_season_nb, own.team_id, own.opponent_id, own.side, own.earned
), seasons AS (
    SELECT league_id, season_nb, division, team_id, count(*) AS played, sum(earned)::BIGINT AS points,
        sum(expected) AS expected_points, round(sum(earned) - sum(expected), 6) + 0 AS luck
    FROM expectations
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY league_id, season_nb, division ORDER BY luck DESC))::INT AS luck_rank
FROM seasons
