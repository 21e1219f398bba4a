SELECT result_id, heading, matchweek FROM headed_results
