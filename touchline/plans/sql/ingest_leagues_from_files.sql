WITH requested AS (
    SELECT request_id, matchweek, count(*) AS slots,
        count(*) FILTER (result_id IS NULL) AS no_week,
        count(result_id) FILTER (game_link IS NULL) AS no_link,
        count(game_link) FILTER (capture_id IS NULL) AS no_page,
        count(capture_id) FILTER (capture_id NOT IN (SELECT capture_id FROM accepted_pages)) AS rejected
    FROM requested_slots
    GROUP BY ALL
), written AS (
    SELECT request_id, game_season_nb AS matchweek, count(*) AS ingested, sum(h_total_goals + v_total_goals) AS goals,
        sum(
            h_valise + h_ubereats + h_suarez + h_zahia + h_miroir
            + h_chapron + h_tonton + h_decat + h_5defenseurs + h_4defenseurs
            + v_valise + v_ubereats + v_suarez + v_zahia + v_miroir
            + v_chapron + v_tonton + v_decat + v_5defenseurs + v_4defenseurs
        ) AS cards
    FROM requested_matches
    GROUP BY ALL
)
SELECT requested.*, coalesce(ingested, 0) AS ingested, coalesce(goals, 0)::BIGINT AS goals,
    coalesce(cards, 0)::BIGINT AS cards
FROM requested LEFT JOIN written USING (request_id, matchweek)
