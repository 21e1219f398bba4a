WITH RECURSIVE held AS (
    SELECT DISTINCT board_id, team, bonus FROM labelled_cards JOIN board_sides USING (board_id, team)
    WHERE known AND is_latest
), total AS (
    SELECT count(DISTINCT (board_id, team)) AS all_hands FROM held
), singles AS (
    SELECT *, count(*) OVER (PARTITION BY bonus) / (SELECT all_hands FROM total) AS chance FROM held
), subsets AS (
    SELECT board_id, team, bonus, bonus AS combination, chance FROM singles
    UNION ALL
    SELECT board_id, team, singles.bonus, combination || '+' || singles.bonus, subsets.chance * singles.chance
    FROM subsets JOIN singles USING (board_id, team)
    WHERE singles.bonus > subsets.bonus
)
SELECT combination, count(*) AS hands, count(*) / all_hands AS support, support / min(chance) AS lift
FROM subsets, total
WHERE combination <> bonus
GROUP BY combination, all_hands
HAVING 1000 * count(*) >= all_hands
