WITH uses AS (
    SELECT id, count(*) AS links
    FROM (
        SELECT unnest([batter_id, bowler_id, non_striker_id]) AS id FROM stored_deliveries
        UNION ALL SELECT player_out_id FROM stored_wickets
        UNION ALL SELECT player_of_match_id FROM stored_matches
    )
    GROUP BY id
)
SELECT min(p.id) AS id, team_id, name, count(*) AS copies, coalesce(sum(links), 0)::BIGINT AS links
FROM stored_players p LEFT JOIN uses ON uses.id = p.id
GROUP BY team_id, name, CASE WHEN name IS NULL THEN p.id END
