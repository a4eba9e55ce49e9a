WITH counts AS (
    SELECT match_type, phase, coalesce(w.kind, 'unknown') AS kind, count(*) AS dismissals
    FROM stored_wickets w JOIN {phased_balls} b ON b.id = w.delivery_id
    GROUP BY ALL
)
SELECT *, dismissals / sum(dismissals) OVER (PARTITION BY match_type, phase) AS share
FROM counts
