-- The elements of known kinds on match pages, with the paragraphs and icons inside them.
SELECT
    element.page_id AS capture_id, element.kind, element.start, element.stop, element.parent, element.text,
    coalesce(list(inside.text ORDER BY inside.start) FILTER (inside.tag = 'p'), []) AS paragraphs,
    coalesce(list(inside.fill ORDER BY inside.start) FILTER (inside.tag = 'svg'), []) AS icons
FROM page_elements element
LEFT JOIN page_elements inside
    ON inside.source = element.source AND inside.page_id = element.page_id
    AND inside.start > element.start AND inside.start < element.stop
WHERE element.source = 'match' AND element.kind IS NOT NULL
GROUP BY ALL
