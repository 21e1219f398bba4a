WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY league_id, season_nb, division) AS teams FROM stored_teams
), requests AS (
    SELECT 'league' AS source, request_id, nb_players, max(teams) AS teams_seen
    FROM league_requests LEFT JOIN counted USING (league_id, season_nb, division) GROUP BY ALL
    UNION ALL
    SELECT 'team', request_id, nb_players, max(teams) FROM asked_teams LEFT JOIN counted USING (team_id) GROUP BY ALL
)
SELECT *,
    CASE
        WHEN nb_players IS NULL THEN 'missing'
        WHEN nb_players NOT IN (4, 6, 8, 10) THEN 'invalid'
        WHEN teams_seen <> nb_players THEN 'mismatch'
    END AS problem
FROM requests
WHERE problem IS NOT NULL
