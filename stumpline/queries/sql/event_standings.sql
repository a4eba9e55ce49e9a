WITH results AS (
    SELECT event_name, year, gender, name, count(*) AS played, count(*) FILTER (winner = name) AS won,
           count(*) FILTER (winner = opponent) AS lost, count(*) FILTER (winner IS NULL) AS undecided
    FROM {game_sides}
    WHERE event_name IS NOT NULL
    GROUP BY ALL
)
SELECT *, 2 * won + undecided AS points,
       rank() OVER (PARTITION BY event_name, year, gender ORDER BY 2 * won + undecided DESC, won DESC)::INT AS position
FROM results
