SELECT
    match_id, 'home' AS side,
    h_valise AS valise, h_ubereats AS ubereats, h_suarez AS suarez, h_zahia AS zahia,
    h_miroir AS miroir, h_chapron AS chapron, h_tonton AS tonton, h_decat AS decat,
    h_5defenseurs AS defenseurs_5, h_4defenseurs AS defenseurs_4
FROM bonus
UNION ALL
SELECT
    match_id, 'visitor' AS side,
    v_valise AS valise, v_ubereats AS ubereats, v_suarez AS suarez, v_zahia AS zahia,
    v_miroir AS miroir, v_chapron AS chapron, v_tonton AS tonton, v_decat AS decat,
    v_5defenseurs AS defenseurs_5, v_4defenseurs AS defenseurs_4
FROM bonus
