-- Scorers inside their side's list, inside a block that has no earlier sibling block.
WITH blocks AS (
    SELECT * FROM match_elements WHERE kind = 'block'
    QUALIFY row_number() OVER (PARTITION BY capture_id, parent ORDER BY start) = 1
)
SELECT DISTINCT scorer.*, split_part(scorer.kind, '_', 1) AS team
FROM blocks
JOIN match_elements side_list
    ON side_list.capture_id = blocks.capture_id AND side_list.start BETWEEN blocks.start AND blocks.stop
JOIN match_elements scorer
    ON scorer.capture_id = side_list.capture_id AND scorer.start BETWEEN side_list.start AND side_list.stop
WHERE (side_list.kind, scorer.kind) IN (('home_list', 'home_scorer'), ('visitor_list', 'visitor_scorer'))
