SELECT p.name, inning_id, coalesce(sum(runs_batter), 0)::BIGINT AS runs, count(*) AS balls
FROM {scored_balls} JOIN stored_players p ON p.id = batter_id
WHERE p.name IS NOT NULL AND inning_id IS NOT NULL
GROUP BY ALL
