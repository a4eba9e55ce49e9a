WITH innings AS {innings_totals}
SELECT b.id AS delivery_id, b.matches_id, opening.runs + 1 AS target, (sum(b.runs) OVER so_far)::BIGINT AS score,
       (sum(b.wickets) OVER so_far)::BIGINT AS wickets_down,
       greatest(6 * b.overs::BIGINT - count(*) FILTER (b.legal) OVER so_far, 0) AS balls_left,
       greatest(target - score, 0) AS runs_needed, 6 * runs_needed / nullif(balls_left, 0) AS required_rate
FROM {match_balls} b
JOIN innings reply ON reply.inning_id = b.inning_id AND reply.innings_no = 2
JOIN innings opening ON opening.matches_id = b.matches_id AND opening.innings_no = 1
WHERE b.overs > 0
WINDOW so_far AS (PARTITION BY b.inning_id ORDER BY b.id)
