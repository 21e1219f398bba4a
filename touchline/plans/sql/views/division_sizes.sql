-- Divisions whose latest request names a valid size.
SELECT league_id, season_nb, division, nb_players
FROM league_requests
QUALIFY row_number() OVER (PARTITION BY league_id, season_nb, division ORDER BY request_id DESC) = 1
    AND nb_players IN (4, 6, 8, 10)
