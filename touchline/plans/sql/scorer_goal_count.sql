SELECT capture_id, team, paragraphs[2] AS name, sum(len(icons))::BIGINT AS goals FROM page_scorers GROUP BY ALL
