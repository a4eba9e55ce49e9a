WITH played AS (
    SELECT matches_id, list(runs ORDER BY inning_id) AS runs, list(wickets ORDER BY inning_id) AS wickets
    FROM {innings_totals} GROUP BY matches_id HAVING count(*) = 2
),
margins AS (
    SELECT matches_id, method, 'runs' AS margin_type, by_runs AS recorded, runs[1] - runs[2] AS derived
    FROM stored_outcomes JOIN played USING (matches_id)
    UNION ALL
    SELECT matches_id, method, 'wickets', by_wickets, 10 - wickets[2]
    FROM stored_outcomes JOIN played USING (matches_id)
)
SELECT * EXCLUDE (method), recorded = derived AS agrees
FROM margins
WHERE method IS NULL AND recorded IS NOT NULL
