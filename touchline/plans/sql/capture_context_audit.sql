WITH listings AS (
    SELECT result_id, captured_at, league_id, season_nb, division, matchweek AS game_season_nb,
        unnest(game_links) AS game_link
    FROM headed_results WHERE matchweek IS NOT NULL
), last_listings AS (
    SELECT game_link, result_id, game_season_nb AS listed_week, (league_id, season_nb, division) AS listed_in
    FROM listings
    QUALIFY row_number() OVER (PARTITION BY game_link ORDER BY captured_at DESC, result_id DESC) = 1
)
SELECT DISTINCT capture_id, game_link,
    CASE
        WHEN result_id IS NULL THEN 'unlisted'
        WHEN listed_in <> (league_id, season_nb, division) THEN 'wrong_division'
        ELSE 'wrong_week'
    END AS status,
    result_id, listed_week
FROM match_pages
ANTI JOIN listings USING (game_link, league_id, season_nb, division, game_season_nb)
LEFT JOIN last_listings USING (game_link)
