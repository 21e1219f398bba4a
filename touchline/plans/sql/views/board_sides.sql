-- Both sides of each distinct scoreboard.
SELECT *, 'home' AS team, h_team AS team_name, h_teamid AS team_id, h_player AS manager, v_player AS rival,
    h_score AS goals_for, v_score AS goals_against
FROM read_boards
UNION ALL
SELECT *, 'visitor', v_team, v_teamid, v_player, h_player, v_score, h_score FROM read_boards
