SELECT batter.name, year, sum(runs_batter)::BIGINT AS runs, count(*) AS atbat
FROM {match_balls} JOIN stored_players batter ON batter.id = batter_id
WHERE year IS NOT NULL
GROUP BY ALL
