SELECT
    capture_id, team,
    count(*) FILTER (fill = '#696773') AS real_goals,
    count(*) FILTER (fill = '#45c945') AS awarded_goals,
    count(*) FILTER (fill = '#ef1728') AS saved_goals,
    count(*) FILTER (fill NOT IN ('#696773', '#45c945', '#ef1728')) AS other_icons
FROM (SELECT capture_id, unnest(['home', 'visitor']) AS team FROM page_verdicts WHERE fault IS NULL)
LEFT JOIN (SELECT capture_id, team, unnest(icons) AS fill FROM page_scorers) USING (capture_id, team)
GROUP BY ALL
