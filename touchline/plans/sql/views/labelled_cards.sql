-- Distinct extracted cards with their canonical label.
SELECT DISTINCT *,
    replace(replace(replace(lower(label), ' ', ''), 'chapronrouge', 'chapron'), 'lavaliseànanard', 'valise') AS bonus,
    coalesce(bonus IN (
        'valise', 'ubereats', 'suarez', 'zahia', 'miroir', 'chapron', 'tonton', 'decat',
        '5défenseurs', '4défenseurs', 'capitaine'
    ), false) AS known
FROM bonus_cards
