-- The deliveries whose over, innings and match exist.
SELECT b.*, i.matches_id, i.team_id, m.match_date, year(m.match_date)::INT AS year, m.gender, m.match_type, m.overs
FROM {scored_balls} b
JOIN stored_innings i ON i.id = b.inning_id
JOIN stored_matches m ON m.id = i.matches_id
