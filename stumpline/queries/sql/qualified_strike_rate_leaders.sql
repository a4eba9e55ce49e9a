WITH batters AS (
    SELECT year, gender, match_type, p.name, coalesce(sum(runs_batter), 0)::BIGINT AS runs,
           count(*) FILTER (NOT wide) AS balls_faced
    FROM {match_balls} JOIN stored_players p ON p.id = batter_id
    WHERE year IS NOT NULL AND gender IS NOT NULL AND match_type IS NOT NULL AND p.name IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * runs / balls_faced AS strike_rate,
       row_number() OVER (PARTITION BY year, gender, match_type ORDER BY strike_rate DESC, runs DESC, name)::INT AS rank
FROM batters
WHERE balls_faced >= 30
QUALIFY rank <= 10
