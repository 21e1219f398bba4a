WITH expected AS (
    SELECT capture_id, make_timestamp(epoch_us(captured_at))::DATE AS day, unnest([
        'panel', 'team', 'manager', 'score', 'block', 'home_list', 'visitor_list',
        'home_scorer', 'visitor_scorer', 'home_card', 'visitor_card'
    ]) AS kind
    FROM (SELECT DISTINCT capture_id, captured_at FROM match_pages)
), daily AS (
    SELECT day, kind, count(*) AS pages, count(found.capture_id) AS pages_with
    FROM expected LEFT JOIN (SELECT DISTINCT capture_id, kind FROM match_elements) found USING (capture_id, kind)
    GROUP BY ALL
), compared AS (
    SELECT today.*,
        coalesce(sum(earlier.pages), 0)::BIGINT AS prior_pages,
        coalesce(sum(earlier.pages_with), 0)::BIGINT AS prior_with
    FROM daily today
    LEFT JOIN daily earlier ON earlier.kind = today.kind AND earlier.day BETWEEN today.day - 7 AND today.day - 1
    GROUP BY ALL
)
SELECT *, pages >= 20 AND prior_pages >= 20 AND 5 * pages_with * prior_pages < 4 * prior_with * pages AS alert
FROM compared
