SELECT m.id AS matches_id, m.match_date, m.gender, m.match_type, m.venue, m.winner_id
FROM stored_matches m
WHERE m.winner_id IS NOT NULL
