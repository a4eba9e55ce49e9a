WITH counted AS (
    SELECT o.id AS over_id, o.inning_id, i.matches_id, o.over_number,
           (SELECT count(*) FROM {scored_balls} b WHERE b.over_id = o.id AND b.legal) AS legal_balls,
           coalesce(m.balls_per_over, 6) AS expected_balls,
           o.id = max(o.id) OVER (PARTITION BY o.inning_id) AS is_last
    FROM stored_overs o
    JOIN stored_innings i ON i.id = o.inning_id
    JOIN stored_matches m ON m.id = i.matches_id
)
SELECT * EXCLUDE (is_last)
FROM counted
WHERE legal_balls > expected_balls OR legal_balls < expected_balls AND NOT is_last
