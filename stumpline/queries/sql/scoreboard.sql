-- The live scoreboard once all balls and wickets have arrived.
SELECT inning_id, sum(b.runs)::BIGINT AS runs, count(*) AS balls, max(id) AS last_delivery_id,
       sum(b.wickets)::BIGINT AS wickets, (sum(b.runs) FILTER (id <= last_fall))::BIGINT AS score_at_last_wicket
FROM (SELECT *, max(id) FILTER (wickets > 0) OVER (PARTITION BY inning_id) AS last_fall FROM {scored_balls}) b
WHERE inning_id IS NOT NULL
GROUP BY inning_id
