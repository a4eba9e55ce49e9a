WITH seasons AS (
    SELECT year(match_date)::INT AS year, gender, name, sum(f.wickets)::BIGINT AS wickets,
           sum(f.runs_conceded)::BIGINT AS runs_conceded, sum(f.legal_balls)::BIGINT AS legal_balls,
           6 * sum(f.runs_conceded) / nullif(sum(f.legal_balls), 0) AS economy, max(f.wickets) AS best_wickets,
           first(f.runs_conceded ORDER BY f.wickets DESC, f.runs_conceded) AS best_runs
    FROM {bowling_figures} f
    JOIN stored_innings i ON i.id = f.inning_id
    JOIN stored_matches m ON m.id = i.matches_id
    WHERE gender IS NOT NULL AND match_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY year, gender ORDER BY wickets DESC, runs_conceded, name)::INT AS rank
FROM seasons
WHERE wickets > 0
QUALIFY rank <= 20
