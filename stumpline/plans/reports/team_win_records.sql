-- Games, wins and win percentage of each team by year and gender, without matches settled by the rain rule.
WITH counted AS (
    SELECT id, year(match_date) AS year, gender, winner_id
    FROM matches
    LEFT SEMI JOIN outcomes ON outcomes.matches_id = matches.id AND method IS DISTINCT FROM 'D/L'
    WHERE gender IS NOT NULL AND match_date IS NOT NULL
),
tally AS (
    SELECT name, counted.year, gender, 1 AS played, 0 AS won
    FROM counted JOIN teams ON teams.matches_id = counted.id
    UNION ALL
    SELECT name, counted.year, gender, 0, 1
    FROM counted JOIN teams ON teams.id = counted.winner_id
)
SELECT name, year, gender, sum(played) AS games, sum(won) AS wins,
       bround(try_divide(100 * sum(won), sum(played))) AS winning_percentage
FROM tally
GROUP BY ALL
HAVING games > 0 AND wins > 0
ORDER BY name, year, winning_percentage, gender
