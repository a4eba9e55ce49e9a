SELECT year(match_date)::INT AS year, gender, match_type, toss_decision, count(*) AS match_count,
       count(winner.id) AS decided, count(*) FILTER (toss.name = winner.name) AS toss_wins,
       toss_wins / nullif(decided, 0) AS toss_win_share
FROM stored_matches m
JOIN stored_teams toss ON toss.id = m.toss_winner_id
LEFT JOIN stored_teams winner ON winner.id = m.winner_id
WHERE match_date IS NOT NULL AND gender IS NOT NULL AND match_type IS NOT NULL AND toss_decision IS NOT NULL
GROUP BY 1, 2, 3, 4
