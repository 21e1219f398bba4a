WITH orphans AS (
    SELECT match_id, count(*) AS games_rows,
        count(DISTINCT (league_id, season_nb, division, game_season_nb, h_teamid, v_teamid)) AS fixtures
    FROM games ANTI JOIN bonus USING (match_id)
    GROUP BY ALL
), repairs AS (
    SELECT *
    FROM captured_matches
    SEMI JOIN games USING (match_id, league_id, season_nb, division, game_season_nb, h_teamid, v_teamid)
    WHERE match_id IN (SELECT match_id FROM orphans WHERE fixtures = 1)
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY captured_at DESC, capture_id DESC) = 1
)
SELECT
    match_id, games_rows,
    CASE WHEN fixtures > 1 THEN 'ambiguous' WHEN capture_id IS NULL THEN 'no_page' ELSE 'repaired' END AS status,
    capture_id,
    h_valise, h_ubereats, h_suarez, h_zahia, h_miroir, h_chapron, h_tonton, h_decat, h_5defenseurs,
    h_4defenseurs, v_valise, v_ubereats, v_suarez, v_zahia, v_miroir, v_chapron, v_tonton, v_decat,
    v_5defenseurs, v_4defenseurs
FROM orphans
LEFT JOIN repairs USING (match_id)
