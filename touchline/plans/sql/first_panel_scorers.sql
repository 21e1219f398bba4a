WITH first_panels AS (
    SELECT capture_id, min(start) AS opens, arg_min(stop, start) AS closes
    FROM match_elements WHERE kind = 'panel' GROUP BY ALL
)
SELECT
    capture_id, (row_number() OVER (PARTITION BY capture_id ORDER BY team, start) - 1)::INT AS pos,
    team, paragraphs[2] AS name, len(icons) AS goals,
    [
        list_sum(string_split(piece, '+')::BIGINT[])::BIGINT
        FOR piece IN string_split(translate(paragraphs[1], ' ''', ''), ',')
        IF regexp_full_match(piece, '[0-9]{1,9}(\+[0-9]{1,9})?')
    ] AS minutes
FROM page_scorers
JOIN first_panels USING (capture_id)
JOIN page_verdicts USING (capture_id)
WHERE fault IS NULL AND panels > 1 AND start BETWEEN opens AND closes
