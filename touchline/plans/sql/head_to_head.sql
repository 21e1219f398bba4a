SELECT
    league_id, a.club AS club_a, b.club AS club_b, count(*) AS meetings,
    count(*) FILTER (earned = 3) AS a_wins,
    count(*) FILTER (earned = 1) AS draws,
    count(*) FILTER (earned = 0) AS b_wins,
    sum(goals_for)::BIGINT AS a_goals, sum(goals_against)::BIGINT AS b_goals,
    count(DISTINCT season_nb) AS seasons, max(season_nb) AS last_season,
    max(abs(goals_for - goals_against)) AS widest_margin
FROM result_sides
JOIN stored_teams a USING (league_id, season_nb, division, team_id)
JOIN (SELECT * RENAME (team_id AS opponent_id) FROM stored_teams) b USING (league_id, season_nb, division, opponent_id)
WHERE a.club < b.club
GROUP BY ALL
