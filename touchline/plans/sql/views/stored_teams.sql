-- Each division's team ids, with their club.
SELECT DISTINCT league_id, season_nb, division, team_id,
    if(starts_with(team_id, prefix), team_id[length(prefix) + 1:], team_id) AS club
FROM (SELECT *, league_id || '_' || season_nb || '_' AS prefix, unnest([h_teamid, v_teamid]) AS team_id FROM games)
