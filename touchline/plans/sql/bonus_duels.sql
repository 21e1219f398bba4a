WITH choices AS (
    SELECT match_id, side, bonus FROM clean_counters WHERE cards > 0
)
SELECT
    coalesce(home.bonus, 'none') AS h_bonus, coalesce(visitor.bonus, 'none') AS v_bonus, count(*) AS matches,
    count(*) FILTER (h_total_goals > v_total_goals) AS home_wins,
    count(*) FILTER (h_total_goals = v_total_goals) AS draws,
    count(*) FILTER (h_total_goals < v_total_goals) AS visitor_wins,
    sum(h_total_goals)::BIGINT AS h_goals, sum(v_total_goals)::BIGINT AS v_goals
FROM clean_matches
LEFT JOIN (SELECT * FROM choices WHERE side = 'home') home USING (match_id)
LEFT JOIN (SELECT * FROM choices WHERE side = 'visitor') visitor USING (match_id)
GROUP BY ALL
