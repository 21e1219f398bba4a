WITH seasons AS (
    SELECT league_id, season_nb, division, team_id, string_agg(
        CASE earned WHEN 3 THEN 'W' WHEN 1 THEN 'D' ELSE 'L' END, '' ORDER BY game_season_nb, opponent_id, side
    ) AS letters
    FROM result_sides
    GROUP BY ALL
)
SELECT
    league_id, season_nb, division, team_id,
    list_max([length(run) FOR run IN string_split_regex(letters, '[DL]')]) AS longest_wins,
    list_max([length(run) FOR run IN string_split_regex(letters, 'L')]) AS longest_unbeaten,
    list_max([length(run) FOR run IN string_split_regex(letters, '[WD]')]) AS longest_losses,
    right(letters, 5) AS form,
    length(letters) - length(rtrim(letters, right(letters, 1))) AS current_run
FROM seasons
