WITH per_board AS (
    SELECT league_id, season_nb, name, board_id, sum(coalesce(real_goals, 0) + coalesce(awarded_goals, 0)) AS scored
    FROM (SELECT DISTINCT * FROM scorers) JOIN board_sides USING (board_id, team)
    WHERE is_latest AND name <> ''
    GROUP BY ALL
)
SELECT league_id, season_nb, name, sum(scored)::BIGINT AS goals, count(*) AS matches, max(scored)::BIGINT AS best_match,
    (rank() OVER (PARTITION BY league_id, season_nb ORDER BY sum(scored) DESC))::INT AS position
FROM per_board
GROUP BY league_id, season_nb, name
HAVING goals > 0
QUALIFY position <= 10
