SELECT board_id,
    league_id || '_' || season_nb || '_' || division
        || '_' || regexp_replace(h_team[:4], '^[\s\x0b\x85\pZ]+|[\s\x0b\x85\pZ]+$', '', 'g')
        || '_' || regexp_replace(v_team[:4], '^[\s\x0b\x85\pZ]+|[\s\x0b\x85\pZ]+$', '', 'g') AS match_id
FROM read_boards
