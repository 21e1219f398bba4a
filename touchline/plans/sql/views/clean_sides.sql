-- Both sides of every clean match.
SELECT
    match_id, league_id, season_nb, division, game_season_nb, 'home' AS side,
    h_teamid AS team_id, v_teamid AS opponent_id, h_total_goals AS goals_for, v_total_goals AS goals_against,
    h_valise AS valise, h_ubereats AS ubereats, h_suarez AS suarez, h_zahia AS zahia,
    h_miroir AS miroir, h_chapron AS chapron, h_tonton AS tonton, h_decat AS decat,
    h_5defenseurs AS defenseurs_5, h_4defenseurs AS defenseurs_4
FROM clean_matches
UNION ALL
SELECT
    match_id, league_id, season_nb, division, game_season_nb, 'visitor' AS side,
    v_teamid AS team_id, h_teamid AS opponent_id, v_total_goals AS goals_for, h_total_goals AS goals_against,
    v_valise AS valise, v_ubereats AS ubereats, v_suarez AS suarez, v_zahia AS zahia,
    v_miroir AS miroir, v_chapron AS chapron, v_tonton AS tonton, v_decat AS decat,
    v_5defenseurs AS defenseurs_5, v_4defenseurs AS defenseurs_4
FROM clean_matches
