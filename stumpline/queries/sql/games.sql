-- Matches with exactly two team names, and the winner if it is one of them.
SELECT m.id AS matches_id, m.gender, m.match_date, year(m.match_date)::INT AS year, m.event_name, team_a, team_b,
       CASE WHEN w.name IN (team_a, team_b) THEN w.name END AS winner
FROM stored_matches m
JOIN (
    SELECT matches_id, min(name) AS team_a, max(name) AS team_b
    FROM stored_teams GROUP BY matches_id HAVING count(DISTINCT name) = 2
) sides ON sides.matches_id = m.id
LEFT JOIN stored_teams w ON w.id = m.winner_id
