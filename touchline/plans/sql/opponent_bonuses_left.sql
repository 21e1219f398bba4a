WITH balances AS (
    SELECT own.match_id, own.side, own.team_id, own.opponent_id, own.game_season_nb, bonus,
        allowance - coalesce(sum(cards) FILTER (theirs.game_season_nb < own.game_season_nb), 0) AS balance,
        bool_or(cards > 0 AND theirs.match_id = own.match_id AND theirs.side <> own.side) AS played_now
    FROM clean_sides own
    JOIN division_sizes USING (league_id, season_nb, division)
    JOIN season_allowances USING (nb_players)
    JOIN clean_counters theirs USING (league_id, season_nb, division, bonus)
    WHERE theirs.team_id = own.opponent_id
    GROUP BY own.match_id, own.side, own.team_id, own.opponent_id, own.game_season_nb, bonus, allowance
)
SELECT match_id, side, team_id, opponent_id, game_season_nb,
    (sum(balance) FILTER (bonus = 'miroir'))::BIGINT AS mirrors_left,
    sum(greatest(balance, 0))::BIGINT AS bonuses_left,
    bool_or(played_now AND bonus = 'miroir') AS mirror_played
FROM balances
GROUP BY ALL
