SELECT matches_id, method
FROM stored_outcomes
WHERE method = 'D/L'
