SELECT name, year(match_date)::INT AS year, gender, count(*) AS games
FROM {exclude_methods} JOIN stored_teams USING (matches_id)
WHERE gender IS NOT NULL AND match_date IS NOT NULL
GROUP BY ALL
