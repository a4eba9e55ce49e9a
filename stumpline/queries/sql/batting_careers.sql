SELECT name, gender, match_type, count(*) AS innings_batted, count(*) FILTER (dismissed) AS outs,
       sum(card.runs)::BIGINT AS runs, sum(card.balls_faced)::BIGINT AS balls_faced, max(card.runs) AS high_score,
       count(*) FILTER (card.runs BETWEEN 50 AND 99) AS fifties, count(*) FILTER (card.runs >= 100) AS hundreds,
       sum(card.runs) / nullif(outs, 0) AS average,
       100 * sum(card.runs) / nullif(sum(card.balls_faced), 0) AS strike_rate
FROM {batting_scorecards} card
JOIN stored_innings i ON i.id = card.inning_id
JOIN stored_matches m ON m.id = i.matches_id
WHERE gender IS NOT NULL AND match_type IS NOT NULL
GROUP BY name, gender, match_type
