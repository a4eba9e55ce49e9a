SELECT year(match_date)::INT AS year, gender,
       CASE WHEN match_date IS NULL THEN 'no_date'
            WHEN gender IS NULL THEN 'no_gender'
            WHEN id NOT IN (SELECT matches_id FROM stored_outcomes) THEN 'no_outcome'
            WHEN id IN (SELECT matches_id FROM stored_outcomes WHERE method = 'D/L') THEN 'rain_rule'
            WHEN winner_id IN (SELECT id FROM stored_teams) THEN 'counted'
            ELSE 'counted_without_win' END AS treatment,
       count(*) AS match_count
FROM stored_matches
GROUP BY ALL
