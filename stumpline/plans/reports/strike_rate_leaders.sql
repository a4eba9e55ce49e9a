-- The batters with the most runs per hundred balls of the year.
WITH overs_of_year AS (
    SELECT id FROM overs WHERE inning_id IN (
        SELECT id FROM innings WHERE matches_id IN (
            SELECT id FROM matches WHERE match_date BETWEEN make_date(:year, 1, 1) AND make_date(:year, 12, 31)))
),
by_player_row AS (
    SELECT batter_id, sum(runs_batter) AS scored, count(*) AS faced
    FROM deliveries
    WHERE over_id IN (SELECT id FROM overs_of_year)
    GROUP BY batter_id
),
leaders AS (
    SELECT name, :year AS year, sum(scored) AS runs, sum(faced) AS atbat,
           100 * sum(scored) / sum(faced) AS strike_rate
    FROM by_player_row JOIN players ON players.id = batter_id
    GROUP BY name
    ORDER BY strike_rate DESC NULLS FIRST, name NULLS LAST
    LIMIT :top
)
SELECT *, rank() OVER (ORDER BY strike_rate DESC NULLS FIRST) AS rank
FROM leaders
ORDER BY rank, name NULLS LAST
