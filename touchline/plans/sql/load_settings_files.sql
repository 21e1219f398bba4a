SELECT 'league' AS source, request_id::VARCHAR AS entry, * EXCLUDE (request_id) FROM league_requests
UNION ALL BY NAME
SELECT 'team' AS source, request_id::VARCHAR AS entry, * EXCLUDE (request_id) FROM team_requests
UNION ALL BY NAME
SELECT 'rules' AS source, rule_set AS entry, rules_json FROM bonus_rules
