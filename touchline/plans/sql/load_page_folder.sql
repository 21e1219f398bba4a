SELECT DISTINCT capture_id, league_id, season_nb, division, game_season_nb, game_link,
    coalesce(html <> '', false) AS loaded, strlen(nullif(html, '')) AS n_bytes, sha256(nullif(html, '')) AS sha256
FROM match_pages
