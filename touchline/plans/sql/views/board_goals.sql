-- Goal sums of both sides of each scoreboard.
SELECT
    board_id, team, count(pos) AS scorer_rows,
    coalesce(sum(real_goals), 0)::BIGINT AS real_goals,
    coalesce(sum(awarded_goals), 0)::BIGINT AS awarded_goals,
    coalesce(sum(own_goals), 0)::BIGINT AS own_goals
FROM board_sides
LEFT JOIN (SELECT DISTINCT * FROM scorers) USING (board_id, team)
GROUP BY ALL
