SELECT 'games' AS source, * FROM games UNION ALL BY NAME SELECT 'bonus' AS source, * FROM bonus
