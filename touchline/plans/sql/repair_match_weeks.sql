WITH schedule AS (
    SELECT league_id, season_nb, division,
        league_id || '_' || season_nb || '_' || replace(h_team, ' ', '_') AS h_teamid,
        league_id || '_' || season_nb || '_' || replace(v_team, ' ', '_') AS v_teamid,
        arg_max(game_season_nb, entry_id) AS scheduled_week
    FROM fixture_list
    WHERE replace(h_team, ' ', '_') <> replace(v_team, ' ', '_')
    GROUP BY ALL
), corrected AS (
    SELECT league_id, season_nb, division, coalesce(scheduled_week, game_season_nb) AS week, h_teamid, v_teamid,
        game_season_nb AS old_week, scheduled_week IS NOT NULL AS scheduled
    FROM games LEFT JOIN schedule USING (league_id, season_nb, division, h_teamid, v_teamid)
)
SELECT league_id, season_nb, division, week AS game_season_nb, h_teamid, v_teamid, count(*) AS games_rows,
    count(*) FILTER (old_week <> week) AS moved_rows,
    coalesce(list_sort(list(DISTINCT old_week) FILTER (old_week <> week)), []) AS old_weeks, scheduled
FROM corrected
GROUP BY league_id, season_nb, division, week, h_teamid, v_teamid, scheduled
