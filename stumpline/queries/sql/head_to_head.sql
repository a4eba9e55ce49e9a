SELECT gender, team_a, team_b, count(*) AS games,
       count(*) FILTER (winner = team_a) AS wins_a, count(*) FILTER (winner = team_b) AS wins_b,
       count(*) FILTER (winner IS NULL) AS undecided, max(match_date) AS last_played
FROM {games}
WHERE gender IS NOT NULL
GROUP BY ALL
