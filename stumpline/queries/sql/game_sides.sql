-- Each game with a gender and a date, once for either team.
SELECT *, coalesce(name = winner, false) AS won
FROM (
    SELECT *, team_a AS name, team_b AS opponent FROM {games}
    UNION ALL
    SELECT *, team_b, team_a FROM {games}
)
WHERE gender IS NOT NULL AND match_date IS NOT NULL
