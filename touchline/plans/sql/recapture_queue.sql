SELECT game_link, league_id, season_nb, division, game_season_nb, capture_id, captured_at, fault,
    count(*) OVER same_link AS attempts, bool_or(fault IS NULL) OVER same_link AS accepted_before
FROM page_verdicts
WINDOW same_link AS (PARTITION BY game_link)
QUALIFY fault IS NOT NULL
    AND row_number() OVER (PARTITION BY game_link ORDER BY captured_at DESC, capture_id DESC) = 1
