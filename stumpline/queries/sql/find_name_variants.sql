WITH spellings AS (
    SELECT entity, name, count(*) AS row_count, lower(nfc_normalize(trim(name, ' '))) AS folded
    FROM (SELECT 'team' AS entity, name FROM stored_teams UNION ALL SELECT 'player', name FROM stored_players)
    WHERE name IS NOT NULL
    GROUP BY entity, name
)
SELECT entity, name, row_count,
       first_value(name) OVER (PARTITION BY entity, folded ORDER BY row_count DESC, name) AS preferred
FROM spellings
QUALIFY count(*) OVER (PARTITION BY entity, folded) > 1
