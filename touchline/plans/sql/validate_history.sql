WITH games_rules AS (
    SELECT
        match_id, 'games' AS source,
        h_total_goals <> h_real_goals + h_awarded_goals OR v_total_goals <> v_real_goals + v_awarded_goals
            AS total_mismatch,
        h_teamid = v_teamid AS self_match,
        game_season_nb NOT BETWEEN 1 AND 18 AS week_range,
        match_id NOT IN (SELECT match_id FROM bonus) AS no_bonus
    FROM games
), bonus_rules AS (
    SELECT
        match_id, 'bonus' AS source,
        least(*COLUMNS('^[hv]_')) < 0 AS negative_counter,
        greatest(*COLUMNS('^[hv]_')) > 1 AS repeated_card,
        match_id NOT IN (SELECT match_id FROM games) AS no_game
    FROM bonus
), verdicts AS (
    SELECT * FROM games_rules UNPIVOT (broken FOR rule IN (total_mismatch, self_match, week_range, no_bonus))
    UNION ALL
    SELECT * FROM bonus_rules UNPIVOT (broken FOR rule IN (negative_counter, repeated_card, no_game))
)
SELECT rule, source, count(*) AS checked, count(*) FILTER (broken) AS failed, min(match_id) FILTER (broken) AS example
FROM verdicts
GROUP BY ALL
