SELECT capture_id, game_link, h_team, v_team, h_player, v_player, h_score, v_score
FROM page_verdicts
WHERE panels > 0 AND v_team IS NOT NULL AND v_player IS NOT NULL AND h_score IS NOT NULL AND v_score IS NOT NULL
