SELECT m.id AS matches_id, m.match_date, m.gender, m.match_type, m.venue
FROM stored_matches m
WHERE m.id IN (SELECT matches_id FROM stored_outcomes WHERE method IS DISTINCT FROM 'D/L')
