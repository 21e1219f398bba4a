SELECT capture_id, (row_number() OVER (PARTITION BY capture_id ORDER BY team, start) - 1)::INT AS pos,
    team, paragraphs[2] AS name, len(icons) AS real_goals
FROM page_scorers
