WITH overs AS (
    SELECT o.id AS over_id, o.inning_id, o.over_number, coalesce(sum(b.runs), 0)::BIGINT AS runs,
           coalesce(sum(b.wickets), 0)::BIGINT AS wickets
    FROM stored_overs o LEFT JOIN {scored_balls} b ON b.over_id = o.id
    GROUP BY ALL
)
SELECT *, (sum(runs) OVER so_far)::BIGINT AS total_runs, (sum(wickets) OVER so_far)::BIGINT AS total_wickets
FROM overs
WINDOW so_far AS (PARTITION BY inning_id ORDER BY over_id)
