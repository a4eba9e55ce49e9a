WITH bowled AS (
    SELECT b.inning_id, p.name, b.id, b.id IN (SELECT delivery_id FROM {bowler_wickets}) AS struck,
           row_number() OVER (PARTITION BY b.inning_id, p.name ORDER BY b.id) AS ball_no
    FROM {scored_balls} b
    JOIN stored_players p ON p.id = b.bowler_id
    WHERE b.inning_id IS NOT NULL AND p.name IS NOT NULL
),
strikes AS (
    SELECT *, ball_no - row_number() OVER (PARTITION BY inning_id, name ORDER BY id) AS run FROM bowled WHERE struck
)
SELECT inning_id, name, min(id) AS first_delivery_id, count(*) AS balls_in_a_row
FROM strikes
GROUP BY inning_id, name, run
HAVING count(*) >= 3
