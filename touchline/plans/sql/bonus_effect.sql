WITH counters AS (
    SELECT *, cards > 0 AS used,
        CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END AS points
    FROM clean_sides
    UNPIVOT (cards FOR bonus IN (
        valise, ubereats, suarez, zahia, miroir, chapron, tonton, decat,
        defenseurs_5 AS '5défenseurs', defenseurs_4 AS '4défenseurs'
    ))
)
SELECT
    bonus, side,
    count(*) FILTER (used) AS uses,
    count(*) FILTER (used AND points = 3) AS wins,
    count(*) FILTER (used AND points = 1) AS draws,
    count(*) FILTER (used AND points = 0) AS losses,
    avg(goals_for) FILTER (used) AS mean_goals_for,
    avg(goals_against) FILTER (used) AS mean_goals_against,
    avg(points) FILTER (used) AS mean_points,
    avg(points) FILTER (NOT used) AS mean_points_without
FROM counters
GROUP BY bonus, side
HAVING uses > 0
