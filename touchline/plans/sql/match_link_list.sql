SELECT result_id, league_id, season_nb, division, matchweek,
    (generate_subscripts(game_links, 1) - 1)::INT AS slot, unnest(game_links) AS game_link
FROM headed_results
