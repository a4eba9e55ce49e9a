SELECT name, year, gender, games, coalesce(wins, 0) AS wins,
       round_even(100 * coalesce(wins, 0) / games, 0) AS winning_percentage
FROM {games_played} LEFT JOIN {games_won} USING (name, year, gender)
WHERE EXISTS {decided_matches}
