SELECT * EXCLUDE (previous_rank, places_gained)
FROM {team_rankings}
WHERE year = 2019 AND rank = 1
