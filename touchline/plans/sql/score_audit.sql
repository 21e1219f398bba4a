SELECT capture_id, game_link, h_score, v_score, h_icons, v_icons,
    sign(h_score - v_score) <> sign(h_icons - v_icons) AS outcome_differs
FROM page_verdicts
WHERE fault IS NULL AND (h_score <> h_icons OR v_score <> v_icons)
