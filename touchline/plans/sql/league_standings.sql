SELECT
    league_id, season_nb, division, team_id, count(*) AS played,
    count(*) FILTER (goals_for > goals_against) AS wins,
    count(*) FILTER (goals_for = goals_against) AS draws,
    count(*) FILTER (goals_for < goals_against) AS losses,
    sum(goals_for)::BIGINT AS goals_for, sum(goals_against)::BIGINT AS goals_against,
    sum(earned)::BIGINT AS points, sum(if(side = 'home', earned, 0))::BIGINT AS home_points,
    (rank() OVER (
        PARTITION BY league_id, season_nb, division
        ORDER BY sum(earned) DESC, sum(goals_for - goals_against) DESC, sum(goals_for) DESC
    ))::INT AS position
FROM result_sides
GROUP BY league_id, season_nb, division, team_id
