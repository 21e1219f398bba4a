-- Team requests with the id that they ask about, null without a name.
SELECT *, league_id || '_' || season_nb || '_' || replace(team_name, ' ', '_') AS team_id FROM team_requests
