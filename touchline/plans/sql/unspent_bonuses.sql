WITH complete AS (
    SELECT nb_players, bonus, sum(cards) AS played
    FROM clean_counters JOIN division_sizes USING (league_id, season_nb, division)
    GROUP BY league_id, season_nb, division, team_id, nb_players, bonus
    HAVING list_has_all(list(game_season_nb), generate_series(1, 2 * (nb_players - 1)))
)
SELECT nb_players, bonus, allowance, count(*) AS teams, count(*) FILTER (played = 0) AS never_played,
    sum(greatest(allowance - played, 0))::BIGINT AS unspent
FROM complete JOIN season_allowances USING (nb_players, bonus)
GROUP BY ALL
