WITH cards AS (
    SELECT board_id, known, coalesce(bonus, '') AS bonus, coalesce(label, '') AS spelling,
        count(*) OVER (PARTITION BY coalesce(label, '')) AS frequency
    FROM labelled_cards
)
SELECT bonus, known, count(*) AS cards, count(DISTINCT board_id) AS boards, count(DISTINCT spelling) AS spellings,
    first(spelling ORDER BY frequency DESC, spelling) AS top_spelling
FROM cards
GROUP BY ALL
