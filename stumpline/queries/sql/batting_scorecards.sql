WITH balls AS (SELECT * FROM {scored_balls} WHERE inning_id IS NOT NULL),
batted AS (
    SELECT inning_id, p.name, sum(runs_batter)::BIGINT AS runs, count(*) FILTER (NOT wide) AS balls_faced,
           count(*) FILTER (runs_batter = 4) AS fours, count(*) FILTER (runs_batter = 6) AS sixes
    FROM balls JOIN stored_players p ON p.id = batter_id
    GROUP BY ALL
),
outs AS (
    SELECT inning_id, p.name, first(w.kind ORDER BY w.id) AS how_out
    FROM stored_wickets w JOIN balls ON balls.id = w.delivery_id JOIN stored_players p ON p.id = w.player_out_id
    GROUP BY ALL
),
appeared AS (
    SELECT inning_id, name FROM batted
    UNION SELECT inning_id, name FROM outs
    UNION SELECT inning_id, p.name FROM balls JOIN stored_players p ON p.id = non_striker_id
)
SELECT inning_id, name, coalesce(runs, 0) AS runs, coalesce(balls_faced, 0) AS balls_faced,
       coalesce(fours, 0) AS fours, coalesce(sixes, 0) AS sixes, outs.name IS NOT NULL AS dismissed, how_out
FROM appeared LEFT JOIN batted USING (inning_id, name) LEFT JOIN outs USING (inning_id, name)
WHERE name IS NOT NULL
