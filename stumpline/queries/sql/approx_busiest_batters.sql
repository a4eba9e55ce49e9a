SELECT p.name, count(*) AS est_balls, (sum(count(*)) OVER ())::BIGINT AS total_balls
FROM stored_deliveries JOIN stored_players p ON p.id = batter_id
WHERE p.name IS NOT NULL
GROUP BY p.name
QUALIFY est_balls >= total_balls / 1000
