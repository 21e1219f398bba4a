WITH all_rows AS (
    SELECT * FROM games UNION ALL BY NAME SELECT * FROM bonus UNION ALL BY NAME SELECT * FROM captured_matches
)
SELECT
    match_id, count(capture_id) AS new_rows, count(h_teamid) AS games_rows, count(h_valise) AS bonus_rows,
    coalesce(sum(h_total_goals + v_total_goals), 0)::BIGINT AS goals,
    coalesce(sum(
        h_valise + h_ubereats + h_suarez + h_zahia + h_miroir
        + h_chapron + h_tonton + h_decat + h_5defenseurs + h_4defenseurs
        + v_valise + v_ubereats + v_suarez + v_zahia + v_miroir
        + v_chapron + v_tonton + v_decat + v_5defenseurs + v_4defenseurs
    ), 0)::BIGINT AS cards
FROM all_rows
GROUP BY ALL
