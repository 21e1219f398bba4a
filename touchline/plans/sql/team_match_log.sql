SELECT team_id, match_id, division, game_season_nb, side, opponent_id, goals_for, goals_against,
    valise, ubereats, suarez, zahia, miroir, chapron, tonton, decat, defenseurs_5, defenseurs_4
FROM paired_sides SEMI JOIN asked_teams USING (team_id)
