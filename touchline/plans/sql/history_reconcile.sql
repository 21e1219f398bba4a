WITH all_rows AS (
    SELECT match_id, games AS game, NULL AS cards FROM games UNION ALL SELECT match_id, NULL, bonus FROM bonus
)
SELECT
    match_id, count(game) AS games_rows, count(cards) AS bonus_rows,
    count(DISTINCT game) AS games_versions, count(DISTINCT cards) AS bonus_versions,
    games_rows * bonus_rows AS joined_rows,
    CASE
        WHEN bonus_rows = 0 THEN 'no_bonus'
        WHEN games_rows = 0 THEN 'no_game'
        WHEN games_versions > 1 OR bonus_versions > 1 THEN 'conflicting'
        ELSE 'repeated'
    END AS status
FROM all_rows
GROUP BY match_id
HAVING games_rows <> 1 OR bonus_rows <> 1
