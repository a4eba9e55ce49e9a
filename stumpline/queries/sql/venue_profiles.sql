SELECT venue, match_type, count(*) AS match_count, avg(runs) AS avg_first_innings, max(runs) AS max_first_innings,
       count(winner.id) AS decided, count(*) FILTER (opening.team = winner.name) AS bat_first_wins,
       count(*) FILTER (toss.name = winner.name) AS toss_wins
FROM stored_matches m
JOIN {innings_totals} opening ON opening.matches_id = m.id AND opening.innings_no = 1
LEFT JOIN stored_teams winner ON winner.id = m.winner_id
LEFT JOIN stored_teams toss ON toss.id = m.toss_winner_id
WHERE venue IS NOT NULL AND match_type IS NOT NULL
GROUP BY ALL
