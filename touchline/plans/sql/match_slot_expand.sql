SELECT request_id, league_id, season_nb, division, matchweek, slot FROM requested_slots
