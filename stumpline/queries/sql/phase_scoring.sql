SELECT t.name, b.gender, b.match_type, b.phase, count(*) FILTER (b.legal) AS legal_balls,
       sum(b.runs)::BIGINT AS runs, sum(b.wickets)::BIGINT AS wickets,
       count(*) FILTER (b.runs_batter IN (4, 6)) AS boundaries,
       6 * sum(b.runs) / nullif(legal_balls, 0) AS run_rate
FROM {phased_balls} b
JOIN stored_teams t ON t.id = b.team_id
WHERE b.gender IS NOT NULL AND b.phase <> 'unknown'
GROUP BY 1, 2, 3, 4
