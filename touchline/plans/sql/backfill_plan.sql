WITH weeks AS (
    SELECT *, unnest(generate_series(1, 2 * (nb_players - 1))) AS game_season_nb FROM division_sizes
), shortfalls AS (
    SELECT league_id, season_nb, division, nb_players, game_season_nb, nb_players // 2 - count(h_teamid) AS shortfall
    FROM weeks
    LEFT JOIN (SELECT DISTINCT league_id, season_nb, division, game_season_nb, h_teamid, v_teamid FROM games)
        USING (league_id, season_nb, division, game_season_nb)
    GROUP BY league_id, season_nb, division, nb_players, game_season_nb
)
SELECT league_id, season_nb, division, nb_players,
    list(game_season_nb ORDER BY game_season_nb) AS matchweeks, sum(shortfall)::BIGINT AS missing_matches
FROM shortfalls
WHERE shortfall > 0
GROUP BY ALL
