-- The team of each gender with the highest win percentage of the year; more wins break a tie.
WITH counted AS (
    SELECT id, gender, winner_id
    FROM matches
    LEFT SEMI JOIN outcomes ON outcomes.matches_id = matches.id AND method IS DISTINCT FROM 'D/L'
    WHERE gender IS NOT NULL AND match_date BETWEEN make_date(:year, 1, 1) AND make_date(:year, 12, 31)
),
tally AS (
    SELECT name, gender, 1 AS played, 0 AS won FROM counted JOIN teams ON teams.matches_id = counted.id
    UNION ALL
    SELECT name, gender, 0, 1 FROM counted JOIN teams ON teams.id = counted.winner_id
),
records AS (
    SELECT name, :year AS year, gender, sum(played) AS games, sum(won) AS wins,
           bround(try_divide(100 * sum(won), sum(played))) AS winning_percentage
    FROM tally
    GROUP BY name, gender
    HAVING games > 0 AND wins > 0
)
FROM records
|> EXTEND row_number() OVER (PARTITION BY gender ORDER BY winning_percentage DESC, wins DESC, name) AS rank
|> WHERE rank = 1
