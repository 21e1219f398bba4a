SELECT board_id, score_text, h_score, v_score FROM read_boards
