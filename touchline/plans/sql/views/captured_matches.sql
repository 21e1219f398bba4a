-- The history rows of each accepted capture.
SELECT
    capture_id, captured_at,
    concat_ws('_', league_id, season_nb, division,
        regexp_replace(h_team[:4], '^[\s\x0b\x85\pZ]+|[\s\x0b\x85\pZ]+$', '', 'g'),
        regexp_replace(v_team[:4], '^[\s\x0b\x85\pZ]+|[\s\x0b\x85\pZ]+$', '', 'g')) AS match_id,
    league_id, division, season_nb,
    concat_ws('_', league_id, season_nb, h_team) AS h_teamid,
    concat_ws('_', league_id, season_nb, v_team) AS v_teamid,
    h_real_goals + h_awarded_goals AS h_total_goals, h_awarded_goals, h_real_goals,
    0::BIGINT AS h_own_goals, 0::BIGINT AS h_red_cards,
    v_real_goals + v_awarded_goals AS v_total_goals, v_awarded_goals, v_real_goals,
    0::BIGINT AS v_own_goals, 0::BIGINT AS v_red_cards,
    game_season_nb,
    h_valise, h_ubereats, h_suarez, h_zahia, h_miroir, h_chapron, h_tonton, h_decat, h_5defenseurs,
    h_4defenseurs, v_valise, v_ubereats, v_suarez, v_zahia, v_miroir, v_chapron, v_tonton, v_decat,
    v_5defenseurs, v_4defenseurs
FROM accepted_pages
