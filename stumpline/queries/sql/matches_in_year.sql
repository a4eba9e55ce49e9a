SELECT m.id AS matches_id, m.match_date, m.gender, m.match_type, m.venue
FROM stored_matches m
WHERE year(m.match_date) = 2019
