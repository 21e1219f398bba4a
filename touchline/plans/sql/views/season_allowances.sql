-- The allowance in force for every valid size and budgeted bonus.
WITH wanted AS (
    SELECT nb_players,
        unnest(['valise', 'ubereats', 'suarez', 'zahia', 'miroir', 'chapron', 'tonton', 'decat']) AS bonus
    FROM (SELECT unnest([4, 6, 8, 10])::BIGINT AS nb_players)
)
SELECT nb_players, bonus, coalesce(allowance, 0) AS allowance
FROM wanted
LEFT JOIN (SELECT * FROM rule_allowances WHERE rule_set = 'standard') USING (nb_players, bonus)
