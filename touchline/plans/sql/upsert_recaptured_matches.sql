WITH merged_games AS (
    SELECT *, 'kept' AS action FROM games ANTI JOIN replacing_matches USING (match_id)
    UNION ALL BY NAME
    SELECT * FROM replacing_matches
), merged_bonus AS (
    SELECT match_id, count(*) AS bonus_rows, sum(
        h_valise + h_ubereats + h_suarez + h_zahia + h_miroir
        + h_chapron + h_tonton + h_decat + h_5defenseurs + h_4defenseurs
        + v_valise + v_ubereats + v_suarez + v_zahia + v_miroir
        + v_chapron + v_tonton + v_decat + v_5defenseurs + v_4defenseurs
    )::BIGINT AS cards
    FROM (
        SELECT * FROM bonus ANTI JOIN replacing_matches USING (match_id)
        UNION ALL BY NAME
        SELECT * FROM replacing_matches
    )
    GROUP BY ALL
)
SELECT
    match_id, league_id, division, season_nb, h_teamid, v_teamid, h_total_goals, h_awarded_goals,
    h_real_goals, h_own_goals, h_red_cards, v_total_goals, v_awarded_goals, v_real_goals,
    v_own_goals, v_red_cards, game_season_nb,
    action, coalesce(bonus_rows, 0) AS bonus_rows, coalesce(cards, 0) AS cards
FROM merged_games
LEFT JOIN merged_bonus USING (match_id)
