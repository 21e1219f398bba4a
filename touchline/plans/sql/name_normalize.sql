SELECT board_id, h_team, v_team, h_player, v_player FROM read_boards
