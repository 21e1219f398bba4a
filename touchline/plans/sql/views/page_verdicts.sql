-- Each capture with its scoreboard, its icon counts and its fault, if any.
WITH shown AS (
    SELECT
        capture_id,
        count(*) FILTER (kind = 'panel') AS panels,
        list(replace(text, ' ', '_') ORDER BY start) FILTER (kind = 'team') AS teams,
        list(replace(text, ' ', '_') ORDER BY start) FILTER (kind = 'manager') AS managers,
        string_split(arg_min(text, start) FILTER (kind = 'score'), ' ') AS score
    FROM match_elements
    GROUP BY ALL
), scored AS (
    SELECT
        capture_id,
        bool_or(len(paragraphs) < 2) AS bad_scorer,
        sum(len(icons)) FILTER (team = 'home') AS home_icons,
        sum(len(icons)) FILTER (team = 'visitor') AS visitor_icons
    FROM page_scorers
    GROUP BY ALL
), bad_cards AS (
    SELECT capture_id, true AS bad_card, first(bonus ORDER BY pos) AS first_unknown
    FROM page_cards WHERE NOT known GROUP BY capture_id
)
SELECT
    page.*, panels,
    teams[1] AS h_team, teams[2] AS v_team, managers[1] AS h_player, managers[4] AS v_player,
    CASE WHEN regexp_full_match(score[1], '[0-9]{1,9}') THEN score[1]::BIGINT END AS h_score,
    CASE WHEN regexp_full_match(score[3], '[0-9]{1,9}') THEN score[3]::BIGINT END AS v_score,
    coalesce(home_icons, 0)::BIGINT AS h_icons,
    coalesce(visitor_icons, 0)::BIGINT AS v_icons,
    CASE
        WHEN coalesce(panels, 0) = 0 THEN 'no_panel'
        WHEN bad_scorer THEN 'bad_scorer'
        WHEN v_team IS NULL THEN 'few_teams'
        WHEN v_player IS NULL THEN 'few_managers'
        WHEN h_score IS NULL OR v_score IS NULL THEN 'bad_score'
        WHEN bad_card THEN 'bad_card'
    END AS fault,
    if(fault = 'bad_card', first_unknown, NULL) AS unknown_label
FROM (SELECT DISTINCT * FROM match_pages) page
LEFT JOIN shown USING (capture_id)
LEFT JOIN scored USING (capture_id)
LEFT JOIN bad_cards USING (capture_id)
