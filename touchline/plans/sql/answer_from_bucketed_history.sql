WITH pairs AS (
    SELECT *
    FROM (
        SELECT match_id, h_teamid AS home, v_teamid AS visitor FROM games
        UNION ALL
        SELECT match_id, h_teamid, v_teamid FROM captured_matches
    )
    JOIN (SELECT * FROM bonus UNION ALL BY NAME SELECT * FROM captured_matches) USING (match_id)
), played_after AS (
    SELECT if(counter[1] = 'h', home, visitor) AS team_id, counter[3:] AS bonus, sum(cards) AS cards
    FROM pairs
    UNPIVOT (cards FOR counter IN (COLUMNS('^[hv]_(valise|ubereats|suarez|zahia|miroir|chapron|tonton|decat)$')))
    GROUP BY ALL
)
SELECT request_id, team_id, bonus, allowance, coalesce(cards, 0)::BIGINT AS played,
    (allowance - coalesce(cards, 0))::BIGINT AS remaining
FROM request_balances
LEFT JOIN played_after USING (team_id, bonus)
