-- What each accepted capture says about its match.
SELECT
    capture_id, captured_at, league_id, season_nb, division, game_season_nb, h_team, v_team,
    h_icons AS h_real_goals, v_icons AS v_real_goals, 0::BIGINT AS h_awarded_goals, 0::BIGINT AS v_awarded_goals,
    count(*) FILTER (team = 'home' AND bonus = 'valise') AS h_valise,
    count(*) FILTER (team = 'home' AND bonus = 'ubereats') AS h_ubereats,
    count(*) FILTER (team = 'home' AND bonus = 'suarez') AS h_suarez,
    count(*) FILTER (team = 'home' AND bonus = 'zahia') AS h_zahia,
    count(*) FILTER (team = 'home' AND bonus = 'miroir') AS h_miroir,
    count(*) FILTER (team = 'home' AND bonus = 'chapron') AS h_chapron,
    count(*) FILTER (team = 'home' AND bonus = 'tonton') AS h_tonton,
    count(*) FILTER (team = 'home' AND bonus = 'decat') AS h_decat,
    count(*) FILTER (team = 'home' AND bonus = '5défenseurs') AS h_5defenseurs,
    count(*) FILTER (team = 'home' AND bonus = '4défenseurs') AS h_4defenseurs,
    count(*) FILTER (team = 'visitor' AND bonus = 'valise') AS v_valise,
    count(*) FILTER (team = 'visitor' AND bonus = 'ubereats') AS v_ubereats,
    count(*) FILTER (team = 'visitor' AND bonus = 'suarez') AS v_suarez,
    count(*) FILTER (team = 'visitor' AND bonus = 'zahia') AS v_zahia,
    count(*) FILTER (team = 'visitor' AND bonus = 'miroir') AS v_miroir,
    count(*) FILTER (team = 'visitor' AND bonus = 'chapron') AS v_chapron,
    count(*) FILTER (team = 'visitor' AND bonus = 'tonton') AS v_tonton,
    count(*) FILTER (team = 'visitor' AND bonus = 'decat') AS v_decat,
    count(*) FILTER (team = 'visitor' AND bonus = '5défenseurs') AS v_5defenseurs,
    count(*) FILTER (team = 'visitor' AND bonus = '4défenseurs') AS v_4defenseurs
FROM page_verdicts
LEFT JOIN page_cards USING (capture_id)
WHERE fault IS NULL
GROUP BY ALL
