WITH lines AS (
    SELECT team_id, unnest(['home', 'visitor', 'both']) AS side FROM (SELECT DISTINCT team_id FROM paired_sides)
)
SELECT
    lines.team_id, lines.side, count(match_id) AS joined_rows,
    coalesce(sum(valise), 0)::BIGINT AS valise,
    coalesce(sum(ubereats), 0)::BIGINT AS ubereats,
    coalesce(sum(suarez), 0)::BIGINT AS suarez,
    coalesce(sum(zahia), 0)::BIGINT AS zahia,
    coalesce(sum(miroir), 0)::BIGINT AS miroir,
    coalesce(sum(chapron), 0)::BIGINT AS chapron,
    coalesce(sum(tonton), 0)::BIGINT AS tonton,
    coalesce(sum(decat), 0)::BIGINT AS decat
FROM lines
LEFT JOIN paired_sides pair ON pair.team_id = lines.team_id AND lines.side IN (pair.side, 'both')
GROUP BY ALL
