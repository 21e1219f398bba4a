SELECT team_id, bonus, sum(cards)::BIGINT AS played FROM paired_counters GROUP BY team_id, bonus HAVING played <> 0
