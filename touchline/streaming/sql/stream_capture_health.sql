SELECT
    to_timestamp(floor(epoch(captured_at) / 3600) * 3600) AS hour_start,
    count(*) AS captures,
    count(*) FILTER (coalesce(html, '') = '') AS blank,
    count(fault) AS rejected,
    count(*) FILTER (fault = 'bad_card') AS bad_cards,
    coalesce(sum(strlen(html)), 0)::BIGINT AS html_bytes
FROM page_verdicts
GROUP BY ALL
