SELECT
    match_id, count(*) AS games_rows, count(*) AS bonus_rows, sum(h_total_goals + v_total_goals)::BIGINT AS goals,
    sum(
        h_valise + h_ubereats + h_suarez + h_zahia + h_miroir
        + h_chapron + h_tonton + h_decat + h_5defenseurs + h_4defenseurs
        + v_valise + v_ubereats + v_suarez + v_zahia + v_miroir
        + v_chapron + v_tonton + v_decat + v_5defenseurs + v_4defenseurs
    )::BIGINT AS cards
FROM captured_matches
GROUP BY ALL
