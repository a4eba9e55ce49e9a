-- The dismissals that are credited to the bowler.
SELECT * FROM stored_wickets
WHERE kind IN ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket')
