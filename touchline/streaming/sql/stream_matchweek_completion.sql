WITH links AS (
    SELECT league_id, season_nb, division, game_season_nb, game_link, min(captured_at) AS link_at
    FROM scoreboards GROUP BY ALL
)
SELECT league_id, season_nb, division, game_season_nb, nb_players // 2 AS expected, count(*) AS seen,
    min(link_at) AS first_at, list(link_at ORDER BY link_at)[nb_players // 2] AS completed_at
FROM links JOIN division_sizes USING (league_id, season_nb, division)
GROUP BY league_id, season_nb, division, game_season_nb, nb_players
