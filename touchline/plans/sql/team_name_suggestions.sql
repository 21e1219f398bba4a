-- levenshtein() counts bytes, so each pair of ids is first respelled with one ASCII letter per character.
WITH unmatched AS (
    SELECT * FROM asked_teams ANTI JOIN stored_teams USING (team_id) WHERE team_name IS NOT NULL
), pairs AS (
    SELECT request_id, known.team_id AS suggested_id,
        string_split(lower(unmatched.team_id), '') AS typed, string_split(lower(known.team_id), '') AS meant,
        typed || meant AS alphabet
    FROM unmatched JOIN stored_teams known USING (league_id, season_nb)
), nearest AS (
    SELECT request_id, suggested_id, levenshtein(
        array_to_string([chr(list_position(list_sort(list_distinct(alphabet)), letter)) FOR letter IN typed], ''),
        array_to_string([chr(list_position(list_sort(list_distinct(alphabet)), letter)) FOR letter IN meant], '')
    )::INT AS distance
    FROM pairs
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY distance, suggested_id) = 1 AND distance <= 3
)
SELECT request_id, team_id, suggested_id, distance FROM unmatched LEFT JOIN nearest USING (request_id)
