WITH texts AS (
    SELECT capture_id,
        list(text ORDER BY start) FILTER (kind = 'team') AS teams,
        list(text ORDER BY start) FILTER (kind = 'manager') AS managers,
        arg_min(text, start) FILTER (kind = 'score') AS score_text
    FROM match_elements
    GROUP BY ALL
)
SELECT capture_id AS board_id, league_id, season_nb, division, game_season_nb, game_link,
    teams[1] AS h_team, teams[2] AS v_team, managers[1] AS h_player, managers[4] AS v_player, score_text, captured_at
FROM page_verdicts JOIN texts USING (capture_id)
WHERE fault IS NULL
