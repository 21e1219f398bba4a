SELECT * FROM games
UNION ALL
SELECT
    match_id, league_id, division, season_nb, h_teamid, v_teamid, h_total_goals, h_awarded_goals,
    h_real_goals, h_own_goals, h_red_cards, v_total_goals, v_awarded_goals, v_real_goals,
    v_own_goals, v_red_cards, game_season_nb
FROM extracted_matches
