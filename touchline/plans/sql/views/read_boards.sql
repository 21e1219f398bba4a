-- Distinct scoreboards with underscored names, team ids and their score if it is readable.
WITH distinct_boards AS (
    SELECT DISTINCT * REPLACE (
        replace(h_team, ' ', '_') AS h_team, replace(v_team, ' ', '_') AS v_team,
        replace(h_player, ' ', '_') AS h_player, replace(v_player, ' ', '_') AS v_player
    ), string_split(score_text, ' ') AS pieces
    FROM scoreboards
)
SELECT * EXCLUDE (pieces),
    league_id || '_' || season_nb || '_' || h_team AS h_teamid,
    league_id || '_' || season_nb || '_' || v_team AS v_teamid,
    regexp_full_match(pieces[1], '[0-9]{1,9}') AND regexp_full_match(pieces[3], '[0-9]{1,9}') AS readable,
    CASE WHEN readable THEN pieces[1]::BIGINT END AS h_score,
    CASE WHEN readable THEN pieces[3]::BIGINT END AS v_score,
    row_number() OVER (PARTITION BY game_link ORDER BY captured_at DESC, board_id DESC) = 1 AS is_latest
FROM distinct_boards
