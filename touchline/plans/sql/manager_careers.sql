SELECT
    manager, count(*) AS played,
    count(*) FILTER (goals_for > goals_against) AS wins,
    count(*) FILTER (goals_for = goals_against) AS draws,
    count(*) FILTER (goals_for < goals_against) AS losses,
    sum(goals_for)::BIGINT AS goals_for, sum(goals_against)::BIGINT AS goals_against,
    count(DISTINCT league_id) AS leagues, count(DISTINCT team_id) AS teams,
    min(captured_at) AS first_seen, max(captured_at) AS last_seen
FROM board_sides
WHERE is_latest AND readable AND manager IS NOT NULL
GROUP BY manager
