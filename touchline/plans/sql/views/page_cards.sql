-- Cards on match pages, home cards first.
SELECT
    capture_id,
    (row_number() OVER (PARTITION BY capture_id ORDER BY kind, start) - 1)::INT AS pos,
    split_part(kind, '_', 1) AS team,
    paragraphs[1] AS label,
    replace(replace(replace(lower(label), ' ', ''), 'chapronrouge', 'chapron'), 'lavaliseànanard', 'valise') AS bonus,
    coalesce(bonus IN (
        'valise', 'ubereats', 'suarez', 'zahia', 'miroir', 'chapron', 'tonton', 'decat',
        '5défenseurs', '4défenseurs', 'capitaine'
    ), false) AS known
FROM match_elements
WHERE kind IN ('home_card', 'visitor_card')
