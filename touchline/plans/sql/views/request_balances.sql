-- Allowance and played count of each budgeted bonus for each valid team request.
SELECT request_id, team_id, bonus, allowance, coalesce(sum(cards), 0)::BIGINT AS played, allowance - played AS remaining
FROM asked_teams
JOIN season_allowances USING (nb_players)
LEFT JOIN paired_counters USING (team_id, bonus)
WHERE team_name IS NOT NULL
GROUP BY request_id, team_id, bonus, allowance
