SELECT grouping(year, gender, match_type)::INT AS level, year, gender, match_type,
       count(DISTINCT matches_id) AS match_count, count(*) AS balls, sum(b.runs)::BIGINT AS runs,
       count(*) FILTER (runs_batter = 4) AS fours, count(*) FILTER (runs_batter = 6) AS sixes,
       100 * sum(b.runs) / count(*) AS runs_per_100
FROM {match_balls} b
GROUP BY CUBE (year, gender, match_type)
HAVING count(*) > 0
