WITH appearances AS (
    SELECT DISTINCT p.name, t.name AS team, t.matches_id, m.match_date
    FROM stored_players p JOIN stored_teams t ON t.id = p.team_id JOIN stored_matches m ON m.id = t.matches_id
    WHERE p.name IS NOT NULL AND m.match_date IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY match_date, matches_id, team) AS overall,
           row_number() OVER (PARTITION BY name, team ORDER BY match_date, matches_id) AS for_team
    FROM appearances
)
SELECT name, row_number() OVER spells AS spell_no, team, min(match_date) AS first_date,
       max(match_date) AS last_date, count(*) AS appearances, lead(team) OVER spells AS next_team
FROM numbered
GROUP BY name, team, overall - for_team
WINDOW spells AS (PARTITION BY name ORDER BY min(overall))
