SELECT DISTINCT board_id, pos, team, name, coalesce(real_goals, 0) AS real_goals,
    coalesce(awarded_goals, 0) AS awarded_goals, coalesce(own_goals, 0) AS own_goals
FROM scorers
