WITH played AS (
    SELECT name, year(match_date)::INT AS year, gender, count(*) AS games
    FROM {decided_matches} JOIN stored_teams USING (matches_id)
    WHERE gender IS NOT NULL AND match_date IS NOT NULL AND matches_id IN (SELECT matches_id FROM {exclude_methods})
    GROUP BY ALL
)
SELECT name, year, gender, games, coalesce(wins, 0) AS wins,
       round_even(100 * coalesce(wins, 0) / games, 0) AS winning_percentage
FROM played LEFT JOIN {games_won} USING (name, year, gender)
