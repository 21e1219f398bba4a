WITH plays AS (
    SELECT * REPLACE (coalesce(nb_players, 0) AS nb_players)
    FROM clean_counters LEFT JOIN division_sizes USING (league_id, season_nb, division)
    WHERE cards > 0
)
SELECT nb_players, game_season_nb, bonus,
    sum(cards)::BIGINT AS cards, count(DISTINCT team_id) AS teams, count(DISTINCT league_id) AS leagues
FROM plays
GROUP BY CUBE (nb_players, game_season_nb, bonus)
HAVING count(*) > 0
