SELECT request_id, matchweek, slot::BIGINT AS slot, result_id, game_link,
    CASE
        WHEN result_id IS NULL THEN 'no_week'
        WHEN game_link IS NULL THEN 'no_link'
        WHEN capture_id IS NULL THEN 'no_page'
        ELSE 'found'
    END AS status
FROM requested_slots
