WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY name, gender ORDER BY match_date, matches_id) AS game_no,
           row_number() OVER (PARTITION BY name, gender, won ORDER BY match_date, matches_id) AS result_no,
           count(*) OVER (PARTITION BY name, gender) AS games
    FROM {game_sides}
),
streaks AS (
    SELECT name, gender, count(*) AS wins, min(match_date) AS first_date, max(match_date) AS last_date,
           min(game_no) AS began, bool_or(game_no = games) AS running
    FROM numbered WHERE won
    GROUP BY name, gender, game_no - result_no
)
SELECT name, gender, coalesce(max(wins), 0) AS longest,
       first(first_date ORDER BY wins DESC, began) AS first_date,
       first(last_date ORDER BY wins DESC, began) AS last_date,
       coalesce(max(wins) FILTER (running), 0) AS current_streak
FROM (SELECT DISTINCT name, gender FROM numbered) LEFT JOIN streaks USING (name, gender)
GROUP BY ALL
