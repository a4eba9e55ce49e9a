SELECT name, inning_id, match_date, row_number() OVER career AS innings_no, runs, balls,
       (sum(runs) OVER career)::BIGINT AS career_runs, (sum(runs) OVER recent)::BIGINT AS last5_runs,
       100 * last5_runs / sum(balls) OVER recent AS last5_strike_rate
FROM {batter_innings}
JOIN stored_innings i ON i.id = inning_id
JOIN stored_matches m ON m.id = i.matches_id
WHERE match_date IS NOT NULL
WINDOW career AS (PARTITION BY name ORDER BY match_date, inning_id),
       recent AS (PARTITION BY name ORDER BY match_date, inning_id ROWS 4 PRECEDING)
