WITH placed AS (
    SELECT league_id, season_nb, club, min(division) AS division FROM stored_teams GROUP BY ALL
)
SELECT this.*, later.division AS next_division,
    CASE
        WHEN later.division IS NULL THEN 'gone'
        WHEN later.division < this.division THEN 'promoted'
        WHEN later.division > this.division THEN 'relegated'
        ELSE 'stayed'
    END AS move
FROM placed this
LEFT JOIN placed later
    ON later.league_id = this.league_id AND later.club = this.club AND later.season_nb = this.season_nb + 1
WHERE EXISTS (SELECT 1 FROM games WHERE games.league_id = this.league_id AND games.season_nb = this.season_nb + 1)
