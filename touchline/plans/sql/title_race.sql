WITH scheduled AS (
    SELECT league_id, season_nb, division,
        unnest([concat_ws('_', league_id, season_nb, replace(name, ' ', '_')) FOR name IN [h_team, v_team]]) AS team_id
    FROM fixture_list SEMI JOIN pairing_sides USING (league_id, season_nb, division)
    WHERE replace(h_team, ' ', '_') <> replace(v_team, ' ', '_')
), teams AS (
    SELECT league_id, season_nb, division, team_id, coalesce(sum(earned), 0)::BIGINT AS points,
        2 * (count(*) OVER (PARTITION BY league_id, season_nb, division) - 1) - count(earned) AS matches_left,
        points + 3 * matches_left AS reachable, [sum(goals_for - goals_against), sum(goals_for)] AS tie_break
    FROM (SELECT * FROM pairing_sides UNION ALL BY NAME SELECT * FROM scheduled)
    GROUP BY league_id, season_nb, division, team_id
), rivals AS (
    SELECT own.*, rival.points AS rival_points, rival.reachable AS rival_reachable,
        own.matches_left + rival.matches_left = 0 AS settled, rival.tie_break > own.tie_break AS rival_wins_tie
    FROM teams own JOIN teams rival USING (league_id, season_nb, division)
    WHERE own.team_id <> rival.team_id
)
SELECT league_id, season_nb, division, team_id, points, matches_left, reachable,
    CASE
        WHEN bool_or(rival_points > reachable OR rival_points = reachable AND settled AND rival_wins_tie) THEN 'out'
        WHEN bool_and(points > rival_reachable OR points = rival_reachable AND settled) THEN 'champion'
        ELSE 'contender'
    END AS status
FROM rivals
GROUP BY league_id, season_nb, division, team_id, points, matches_left, reachable
