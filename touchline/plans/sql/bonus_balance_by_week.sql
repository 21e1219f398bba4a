WITH weeks AS (
    SELECT *, unnest(generate_series(1, 2 * (nb_players - 1))) AS week FROM division_sizes
), balances AS (
    SELECT league_id, season_nb, division, team_id, week AS game_season_nb, bonus,
        (allowance - sum(if(clean_counters.game_season_nb <= week, cards, 0)))::BIGINT AS balance
    FROM clean_counters
    JOIN weeks USING (league_id, season_nb, division)
    JOIN season_allowances USING (nb_players, bonus)
    GROUP BY league_id, season_nb, division, team_id, week, bonus, allowance
)
SELECT * FROM balances
PIVOT (max(balance) FOR bonus IN ('valise', 'ubereats', 'suarez', 'zahia', 'miroir', 'chapron', 'tonton', 'decat'))
