WITH played AS (
    SELECT if(counter[1] = 'h', home, visitor) AS team_id, counter[3:] AS bonus, sum(cards) AS cards
    FROM (
        SELECT *
        FROM (SELECT match_id, h_teamid AS home, v_teamid AS visitor FROM captured_matches)
        JOIN captured_matches USING (match_id)
    )
    UNPIVOT (cards FOR counter IN (COLUMNS('^[hv]_(valise|ubereats|suarez|zahia|miroir|chapron|tonton|decat)$')))
    GROUP BY ALL
)
SELECT request_id, team_id, bonus, allowance, coalesce(cards, 0)::BIGINT AS played,
    (allowance - coalesce(cards, 0))::BIGINT AS remaining
FROM asked_teams
JOIN season_allowances USING (nb_players)
LEFT JOIN played USING (team_id, bonus)
WHERE team_name IS NOT NULL
