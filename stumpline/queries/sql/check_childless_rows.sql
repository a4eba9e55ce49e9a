SELECT 'matches' AS table_name, id, 'teams' AS lacks
FROM stored_matches WHERE id NOT IN (SELECT matches_id FROM stored_teams)
UNION ALL SELECT 'matches', id, 'outcomes' FROM stored_matches WHERE id NOT IN (SELECT matches_id FROM stored_outcomes)
UNION ALL SELECT 'matches', id, 'innings' FROM stored_matches WHERE id NOT IN (SELECT matches_id FROM stored_innings)
UNION ALL SELECT 'teams', id, 'players' FROM stored_teams WHERE id NOT IN (SELECT team_id FROM stored_players)
UNION ALL SELECT 'innings', id, 'overs' FROM stored_innings WHERE id NOT IN (SELECT inning_id FROM stored_overs)
UNION ALL SELECT 'overs', id, 'deliveries' FROM stored_overs WHERE id NOT IN (SELECT over_id FROM stored_deliveries)
