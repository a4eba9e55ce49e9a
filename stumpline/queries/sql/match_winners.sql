SELECT m.id AS matches_id, m.match_date, m.gender, m.match_type, m.venue, w.name
FROM stored_matches m
JOIN stored_teams w ON w.id = m.winner_id
