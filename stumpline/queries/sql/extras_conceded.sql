SELECT CASE WHEN batting.name = team_a THEN team_b ELSE team_a END AS name, b.year, count(DISTINCT b.id) AS balls,
       coalesce(sum(x.count) FILTER (extra_type = 'wides'), 0)::BIGINT AS wides,
       coalesce(sum(x.count) FILTER (extra_type = 'noballs'), 0)::BIGINT AS noballs,
       coalesce(sum(x.count) FILTER (extra_type = 'byes'), 0)::BIGINT AS byes,
       coalesce(sum(x.count) FILTER (extra_type = 'legbyes'), 0)::BIGINT AS legbyes,
       coalesce(sum(x.count), 0)::BIGINT - wides - noballs - byes - legbyes AS other_extras,
       100 * coalesce(sum(x.count), 0) / balls AS extras_per_100
FROM {match_balls} b
JOIN {games} g ON g.matches_id = b.matches_id
JOIN stored_teams batting ON batting.id = b.team_id
LEFT JOIN stored_extras x ON x.delivery_id = b.id
WHERE b.year IS NOT NULL AND batting.name IN (team_a, team_b)
GROUP BY 1, 2
