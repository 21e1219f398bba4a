SELECT capture_id, game_link, fault, unknown_label FROM page_verdicts WHERE fault IS NOT NULL
