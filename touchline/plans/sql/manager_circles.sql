WITH RECURSIVE met AS (
    SELECT DISTINCT manager, rival, league_id FROM board_sides WHERE manager IS NOT NULL
), reach AS (
    SELECT manager, manager AS member FROM met
    UNION
    SELECT reach.manager, met.rival FROM reach JOIN met ON met.manager = reach.member WHERE met.rival IS NOT NULL
)
SELECT reach.manager, min(member) AS circle, count(DISTINCT member) AS members, count(DISTINCT league_id) AS leagues
FROM reach JOIN (SELECT DISTINCT manager AS member, league_id FROM met) USING (member)
GROUP BY ALL
