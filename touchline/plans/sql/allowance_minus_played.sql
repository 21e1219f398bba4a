SELECT * FROM (SELECT request_id, team_id, bonus, remaining FROM request_balances)
PIVOT (max(remaining) FOR bonus IN ('valise', 'ubereats', 'suarez', 'zahia', 'miroir', 'chapron', 'tonton', 'decat'))
