WITH distinct_pairs AS (
    SELECT * FROM (SELECT DISTINCT * FROM games) JOIN (SELECT DISTINCT * FROM bonus) USING (match_id)
), once AS (
    SELECT if(counter[1] = 'h', h_teamid, v_teamid) AS team_id, counter[3:] AS bonus,
        sum(cards)::BIGINT AS played_distinct
    FROM distinct_pairs
    UNPIVOT (cards FOR counter IN (COLUMNS('^[hv]_(valise|ubereats|suarez|zahia|miroir|chapron|tonton|decat)$')))
    GROUP BY ALL
)
SELECT team_id, bonus, sum(cards)::BIGINT AS played_stored, played_distinct, played_stored - played_distinct AS excess
FROM paired_counters JOIN once USING (team_id, bonus)
GROUP BY team_id, bonus, played_distinct
HAVING excess <> 0
