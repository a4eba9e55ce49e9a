SELECT name, year(match_date)::INT AS year, gender, count(*) AS wins
FROM {match_winners}
WHERE gender IS NOT NULL AND match_date IS NOT NULL AND matches_id IN (SELECT matches_id FROM {exclude_methods})
GROUP BY ALL
