SELECT board_id, h_teamid, v_teamid FROM read_boards
