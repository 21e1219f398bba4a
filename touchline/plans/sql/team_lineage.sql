WITH RECURSIVE managed AS (
    SELECT DISTINCT league_id, season_nb, team_name, manager FROM board_sides WHERE team_name IS NOT NULL
), links AS (
    SELECT DISTINCT league_id, a.season_nb AS season, a.team_name AS name,
        b.season_nb AS to_season, b.team_name AS to_name
    FROM managed a JOIN managed b USING (league_id)
    WHERE abs(a.season_nb - b.season_nb) = 1 AND (a.team_name = b.team_name OR a.manager = b.manager)
), reach AS (
    SELECT league_id, season_nb, team_name, season_nb AS season, team_name AS name FROM managed
    UNION
    SELECT league_id, season_nb, team_name, to_season, to_name FROM reach JOIN links USING (league_id, season, name)
)
SELECT league_id, season_nb, team_name, min(season) AS first_season, first(name ORDER BY season, name) AS first_name,
    count(*) AS teams, count(DISTINCT name) AS names
FROM reach
GROUP BY ALL
