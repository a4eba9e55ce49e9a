WITH RECURSIVE links AS (
    SELECT DISTINCT m.gender, a.name, b.name AS other
    FROM stored_teams a JOIN stored_teams b USING (matches_id) JOIN stored_matches m ON m.id = a.matches_id
    WHERE m.gender IS NOT NULL
),
reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.gender, r.name, links.other FROM reachable r JOIN links ON links.gender = r.gender AND links.name = r.other
)
SELECT gender, name, min(other) AS pool, count(*) AS pool_size
FROM reachable
GROUP BY ALL
