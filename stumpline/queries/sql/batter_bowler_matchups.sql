SELECT batter.name AS batter, bowler.name AS bowler, count(*) AS balls,
       coalesce(sum(runs_batter), 0)::BIGINT AS runs, count(*) FILTER (runs_batter IN (4, 6)) AS boundaries,
       count(outs.delivery_id) AS dismissals, 100 * runs / balls AS strike_rate
FROM stored_deliveries d
JOIN stored_players batter ON batter.id = d.batter_id
JOIN stored_players bowler ON bowler.id = d.bowler_id
LEFT JOIN (
    SELECT DISTINCT delivery_id, p.name FROM {bowler_wickets} JOIN stored_players p ON p.id = player_out_id
) outs ON outs.delivery_id = d.id AND outs.name = batter.name
WHERE batter.name IS NOT NULL AND bowler.name IS NOT NULL
GROUP BY batter.name, bowler.name
