SELECT *, real_goals + awarded_goals AS total_goals FROM board_goals
