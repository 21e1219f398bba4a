SELECT * FROM bonus
UNION ALL
SELECT
    match_id, h_valise, h_ubereats, h_suarez, h_zahia, h_miroir, h_chapron, h_tonton, h_decat,
    h_5defenseurs, h_4defenseurs, v_valise, v_ubereats, v_suarez, v_zahia, v_miroir, v_chapron,
    v_tonton, v_decat, v_5defenseurs, v_4defenseurs
FROM extracted_matches
