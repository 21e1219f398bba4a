WITH running AS (
    SELECT *,
        sum(cards) OVER (PARTITION BY league_id, season_nb, division, team_id, bonus ORDER BY game_season_nb) AS so_far
    FROM clean_counters
)
SELECT league_id, season_nb, division, team_id, bonus, allowance, sum(cards)::BIGINT AS played,
    min(game_season_nb) FILTER (so_far > allowance) AS first_week
FROM running
JOIN division_sizes USING (league_id, season_nb, division)
JOIN season_allowances USING (nb_players, bonus)
GROUP BY ALL
HAVING sum(cards) > allowance
