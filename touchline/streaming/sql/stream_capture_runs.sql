WITH gaps AS (
    SELECT *, epoch_us(captured_at) - lag(epoch_us(captured_at)) OVER in_order > 600000000 AS starts_run
    FROM (SELECT DISTINCT capture_id, league_id, game_link, captured_at FROM match_pages)
    WINDOW in_order AS (PARTITION BY league_id ORDER BY captured_at, capture_id)
), runs AS (
    SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY league_id ORDER BY captured_at, capture_id) AS run
    FROM gaps
)
SELECT league_id, min(captured_at) AS started_at, max(captured_at) AS ended_at, count(*) AS captures,
    count(DISTINCT game_link) AS links, last(game_link ORDER BY captured_at, capture_id) AS last_link
FROM runs
GROUP BY league_id, run
