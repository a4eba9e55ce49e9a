SELECT t.id AS team_id, t.matches_id, t.name, year(m.match_date)::INT AS year, m.gender,
       CASE WHEN w.id IS NULL THEN 'undecided' WHEN w.name = t.name THEN 'won' ELSE 'lost' END AS result,
       o.by_runs, o.by_wickets, coalesce(o.method = 'D/L', false) AS rain_rule
FROM stored_teams t
JOIN stored_outcomes o USING (matches_id)
JOIN stored_matches m ON m.id = t.matches_id
LEFT JOIN stored_teams w ON w.id = m.winner_id
