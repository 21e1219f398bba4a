WITH steps AS (
    SELECT bonus, lead(bonus) OVER in_order AS next_bonus, lead(game_season_nb) OVER in_order - game_season_nb AS gap
    FROM (
        SELECT DISTINCT league_id, season_nb, division, team_id, game_season_nb, bonus
        FROM clean_counters WHERE cards > 0
    )
    WINDOW in_order AS (PARTITION BY league_id, season_nb, division, team_id ORDER BY game_season_nb, bonus)
)
SELECT bonus, next_bonus, count(*) AS times, count(*) / sum(count(*)) OVER (PARTITION BY bonus) AS share,
    avg(gap) AS mean_gap
FROM steps
WHERE next_bonus IS NOT NULL
GROUP BY bonus, next_bonus
