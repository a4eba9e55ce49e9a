WITH awarded AS (
    SELECT year(match_date)::INT AS year, gender, p.name, count(*) AS awards
    FROM stored_matches m JOIN stored_players p ON p.id = m.player_of_match_id
    WHERE match_date IS NOT NULL AND gender IS NOT NULL AND p.name IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY year, gender ORDER BY awards DESC, name)::INT AS rank
FROM awarded
QUALIFY rank <= 10
