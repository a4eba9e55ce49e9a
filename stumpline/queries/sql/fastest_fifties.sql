WITH progress AS (
    SELECT inning_id, p.name, match_type, b.id AS delivery_id, sum(runs_batter) OVER knock AS score,
           count(*) FILTER (NOT wide) OVER knock AS balls_taken
    FROM {match_balls} b JOIN stored_players p ON p.id = batter_id
    WHERE p.name IS NOT NULL AND match_type IS NOT NULL
    WINDOW knock AS (PARTITION BY inning_id, p.name ORDER BY b.id)
),
fifties AS (
    SELECT * EXCLUDE (score) FROM progress WHERE score >= 50
    QUALIFY row_number() OVER (PARTITION BY inning_id, name ORDER BY delivery_id) = 1
)
SELECT *, rank() OVER (PARTITION BY match_type ORDER BY balls_taken)::INT AS rank
FROM fifties
