-- Each requested week and slot with its results page, its link and that link's latest capture.
WITH latest_results AS (
    SELECT * FROM headed_results WHERE matchweek IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY league_id, season_nb, division, matchweek ORDER BY captured_at DESC, result_id DESC
    ) = 1
), latest_captures AS (
    SELECT game_link, capture_id FROM match_pages
    QUALIFY row_number() OVER (PARTITION BY game_link ORDER BY captured_at DESC, capture_id DESC) = 1
), weeks AS (
    SELECT request_id, league_id, season_nb, division, nb_players, unnest(matchweeks) AS matchweek FROM league_requests
    UNION ALL
    SELECT request_id, league_id, season_nb, division, nb_players, matchweek
    FROM league_requests JOIN latest_results USING (league_id, season_nb, division)
    WHERE matchweeks IS NULL
), slots AS (
    SELECT * EXCLUDE (nb_players), unnest(range(nb_players // 2))::INT AS slot FROM weeks WHERE matchweek IS NOT NULL
), linked AS (
    SELECT slots.*, result_id, game_links[slot + 1] AS game_link
    FROM slots LEFT JOIN latest_results USING (league_id, season_nb, division, matchweek)
)
SELECT * FROM linked LEFT JOIN latest_captures USING (game_link)
