SELECT request_id, team_id, nb_players, bonus, allowance
FROM asked_teams JOIN season_allowances USING (nb_players)
WHERE team_name IS NOT NULL
