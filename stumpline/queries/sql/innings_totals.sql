SELECT i.id AS inning_id, i.matches_id,
       row_number() OVER (PARTITION BY i.matches_id ORDER BY i.id)::INT AS innings_no, t.name AS team,
       coalesce(sum(b.runs), 0)::BIGINT AS runs, coalesce(sum(b.runs_extras), 0)::BIGINT AS extra_runs,
       coalesce(sum(b.wickets), 0)::BIGINT AS wickets, count(*) FILTER (b.legal) AS legal_balls,
       6 * sum(b.runs) / nullif(legal_balls, 0) AS run_rate
FROM stored_innings i
LEFT JOIN stored_teams t ON t.id = i.team_id
LEFT JOIN {scored_balls} b ON b.inning_id = i.id
GROUP BY i.id, i.matches_id, t.name
