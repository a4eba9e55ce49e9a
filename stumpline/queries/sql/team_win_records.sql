SELECT * FROM {games_with_wins}
WHERE wins > 0
ORDER BY name, year, winning_percentage, gender
