WITH captures AS (
    SELECT capture_id, captured_at, match_id,
        (league_id, season_nb, division, game_season_nb, h_teamid, v_teamid) AS fixture
    FROM captured_matches
)
SELECT capture_id, match_id,
    CASE
        WHEN fixture IN (SELECT (league_id, season_nb, division, game_season_nb, h_teamid, v_teamid) FROM games)
            THEN 'stored'
        WHEN row_number() OVER (PARTITION BY fixture ORDER BY captured_at DESC, capture_id DESC) > 1
            THEN 'superseded'
        WHEN match_id IN (SELECT match_id FROM games UNION SELECT match_id FROM bonus)
            OR count(DISTINCT fixture) OVER (PARTITION BY match_id) > 1
            THEN 'conflict'
        ELSE 'inserted'
    END AS action
FROM captures
