-- Each results page with its heading and the week in it.
WITH headings AS (
    SELECT page_id AS result_id, arg_min(text, start) AS heading
    FROM page_elements WHERE source = 'result' AND kind = 'heading' GROUP BY ALL
), pieces AS (
    SELECT *, trim(split_part(split_part(heading, '.', 2), '/', 1)) AS piece FROM headings
)
SELECT DISTINCT result_pages.* EXCLUDE (html), heading,
    CASE WHEN regexp_full_match(piece, '[0-9]{1,9}') THEN piece::BIGINT END AS matchweek
FROM result_pages
LEFT JOIN pieces USING (result_id)
