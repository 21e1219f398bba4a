-- Every element of every saved page with its span, parent, kind and text. Unlike the Spark code, this
-- assumes properly nested tags and knows only a few named entities.
WITH documents AS (
    SELECT 'match' AS source, capture_id AS page_id, html FROM match_pages
    UNION
    SELECT 'result', result_id, html FROM result_pages
), pieces AS (
    SELECT source, page_id, regexp_extract_all(html,
        '(?is)<!--.*?(?:-->|$)|<script\b.*?(?:</script>|$)|<style\b.*?(?:</style>|$)'
        || '|<[a-z/!](?:[^>"'']|"[^"]*"|''[^'']*'')*>|&#?\w+;|[^<&]+|.') AS tokens
    FROM documents
), tokens AS (
    SELECT source, page_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS start FROM pieces
), typed AS (
    SELECT *,
        lower(regexp_extract(token, '^<(/?[a-zA-Z][^\s/>]*)', 1)) AS tag,
        CASE
            WHEN tag LIKE '/%' THEN -1
            WHEN tag IN ('', 'script', 'style', 'br', 'hr', 'img', 'input', 'link', 'meta') THEN 0
            WHEN token LIKE '%/>' THEN 0
            ELSE 1
        END AS step,
        CASE
            WHEN regexp_matches(token, '^<[a-zA-Z/!]') THEN ''
            WHEN token LIKE '&#%;' THEN chr(('0' || token[3:-2])::INT)
            ELSE coalesce(MAP {
                '&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&nbsp;': ' ', '&eacute;': 'é', '&agrave;': 'à'
            }[token], token)
        END AS shown
    FROM tokens
), levelled AS (
    SELECT *, sum(step) OVER (PARTITION BY source, page_id ORDER BY start) + (step < 1)::INT AS level FROM typed
), spans AS (
    SELECT *,
        if(step = 1, lead(start, 1, 2147483647) OVER same_level, start) AS stop
    FROM levelled
    WHERE tag NOT IN ('', 'script', 'style')
    WINDOW same_level AS (PARTITION BY source, page_id, level, step <> 0 ORDER BY start)
), texts AS (
    SELECT span.source, span.page_id, span.start, string_agg(inside.shown, '' ORDER BY inside.start) AS raw
    FROM spans span
    JOIN typed inside
        ON inside.source = span.source AND inside.page_id = span.page_id
        AND inside.start BETWEEN span.start AND span.stop
    WHERE span.step = 1 AND inside.shown <> ''
    GROUP BY ALL
)
SELECT
    span.source, span.page_id, span.tag, span.start, span.stop, parent.start AS parent,
    CASE regexp_extract(span.token, '(?i)\sclass=["'']([^"'']*)', 1)
        WHEN 'sc-bcXHqe sc-dmctIk gmwvWu jMJMOc' THEN 'panel'
        WHEN 'sc-dkrFOg sc-hbqYmb gappF ePpVLH' THEN 'team'
        WHEN 'sc-dkrFOg dciwac' THEN 'manager'
        WHEN 'sc-dkrFOg sc-jTjUTQ dfVVDa ibfwxi' THEN 'score'
        WHEN 'sc-bcXHqe drrRfn' THEN 'block'
        WHEN 'sc-bcXHqe fNHVxg' THEN 'home_list'
        WHEN 'sc-bcXHqe gFNZhX' THEN 'visitor_list'
        WHEN 'sc-bcXHqe gnMozL' THEN 'home_scorer'
        WHEN 'sc-bcXHqe bIJtk' THEN 'visitor_scorer'
        WHEN 'sc-bcXHqe fhMvyb' THEN 'home_card'
        WHEN 'sc-bcXHqe jSNkIw' THEN 'visitor_card'
        WHEN 'sc-dkrFOg iKscri' THEN 'heading'
    END AS kind,
    lower(regexp_extract(span.token, '(?i)\sfill=["'']([^"'']*)', 1)) AS fill,
    trim(regexp_replace(coalesce(texts.raw, ''), '[\s\x0b\x85\pZ]+', ' ', 'g'), ' ') AS text
FROM spans span
ASOF LEFT JOIN (SELECT source, page_id, start, level + 1 AS child_level FROM spans WHERE step = 1) parent
    ON parent.source = span.source AND parent.page_id = span.page_id AND parent.child_level = span.level
    AND parent.start < span.start
LEFT JOIN texts ON texts.source = span.source AND texts.page_id = span.page_id AND texts.start = span.start
WHERE span.step >= 0
