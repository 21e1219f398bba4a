WITH stored AS (
    SELECT *, count(*) OVER (PARTITION BY match_id) > 1 AS is_shared
    FROM (SELECT DISTINCT match_id, league_id, season_nb, division, h_teamid, v_teamid FROM games WHERE h_teamid <> v_teamid)
), sides AS (
    SELECT *, if(side = 'home', h_teamid, v_teamid) AS team_id, if(side = 'home', v_teamid, h_teamid) AS opponent_id
    FROM stored, (VALUES ('home'), ('visitor')) AS both_sides(side)
    WHERE (league_id, season_nb) IN (SELECT (league_id, max(season_nb)) FROM games GROUP BY league_id)
), due AS (
    SELECT league_id, season_nb, division, team_id, opponent_id, if(side = 'home', 'visitor', 'home') AS side FROM sides
    EXCEPT
    SELECT league_id, season_nb, division, team_id, opponent_id, side FROM sides
), per_pairing AS (
    SELECT league_id, season_nb, division, team_id, counter[3:] AS bonus, max(cards) AS cards
    FROM sides
    LEFT JOIN (UNPIVOT bonus ON COLUMNS(* EXCLUDE match_id) INTO NAME counter VALUE cards) counters
        ON sides.match_id = counters.match_id AND counter[1] = side[1]
    GROUP BY league_id, season_nb, division, team_id, opponent_id, counter
), played AS (
    SELECT league_id, season_nb, division, team_id AS opponent_id, bonus, sum(cards) AS cards
    FROM per_pairing
    GROUP BY league_id, season_nb, division, team_id, bonus
), doubts AS (
    SELECT league_id, season_nb, division, team_id AS opponent_id, bool_or(is_shared) AS shared_match_id
    FROM sides
    GROUP BY league_id, season_nb, division, team_id
)
SELECT league_id, season_nb, division, team_id, opponent_id, side,
    (sum(allowance - coalesce(cards, 0)) FILTER (bonus = 'miroir'))::BIGINT AS mirrors_left,
    sum(greatest(allowance - coalesce(cards, 0), 0))::BIGINT AS bonuses_left, shared_match_id
FROM due
JOIN doubts USING (league_id, season_nb, division, opponent_id)
JOIN division_sizes USING (league_id, season_nb, division)
JOIN season_allowances USING (nb_players)
LEFT JOIN played USING (league_id, season_nb, division, opponent_id, bonus)
GROUP BY ALL
