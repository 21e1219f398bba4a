SELECT
    match_id, count(DISTINCT (h_teamid, v_teamid)) AS pairings, count(*) AS games_rows,
    list_sort(list_distinct(list(h_teamid) || list(v_teamid))) AS team_ids,
    min(game_season_nb) AS first_week, max(game_season_nb) AS last_week
FROM games
GROUP BY match_id
HAVING pairings > 1
