WITH islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY game_link ORDER BY captured_at, board_id) AS place,
        place - row_number() OVER (PARTITION BY game_link, h_score, v_score ORDER BY captured_at, board_id) AS island
    FROM read_boards WHERE readable
)
SELECT game_link, (row_number() OVER in_order)::INT AS version, h_score, v_score, count(*) AS captures,
    min(captured_at) AS valid_from, lead(min(captured_at)) OVER in_order AS valid_to
FROM islands
GROUP BY game_link, h_score, v_score, island
WINDOW in_order AS (PARTITION BY game_link ORDER BY min(place))
