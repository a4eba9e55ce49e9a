WITH sides AS {game_sides}
SELECT game.matches_id, game.name,
       count(*) FILTER (game.match_date - earlier.match_date <= 365) AS prior_games,
       count(*) FILTER (game.match_date - earlier.match_date <= 365 AND earlier.won) AS prior_wins,
       prior_wins / nullif(prior_games, 0) AS prior_win_rate,
       min(game.match_date - earlier.match_date)::INT AS rest_days
FROM sides game
LEFT JOIN sides earlier
    ON earlier.name = game.name AND earlier.gender = game.gender AND earlier.match_date < game.match_date
GROUP BY game.matches_id, game.name
