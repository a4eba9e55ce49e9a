WITH keyed(table_name, id, natural_key) AS (
    SELECT 'matches', id, json_array(match_date, venue, gender, match_type, event_name, match_number)
    FROM stored_matches
    UNION ALL SELECT 'teams', id, json_array(matches_id, name) FROM stored_teams
    UNION ALL SELECT 'outcomes', id, json_array(matches_id) FROM stored_outcomes
    UNION ALL SELECT 'players', id, json_array(team_id, name) FROM stored_players
    UNION ALL SELECT 'innings', id, json_array(id) FROM stored_innings
    UNION ALL SELECT 'overs', id, json_array(inning_id, over_number) FROM stored_overs
    UNION ALL SELECT 'deliveries', id, json_array(id) FROM stored_deliveries
    UNION ALL SELECT 'wickets', id, json_array(delivery_id, player_out_id, kind) FROM stored_wickets
    UNION ALL SELECT 'extras', id, json_array(delivery_id, extra_type) FROM stored_extras
),
counted AS (SELECT *, count(*) OVER (PARTITION BY table_name, natural_key) AS holders FROM keyed),
tables AS (
    SELECT unnest(['matches', 'teams', 'outcomes', 'players', 'innings', 'overs', 'deliveries', 'wickets', 'extras'])
        AS table_name
)
SELECT table_name, count(natural_key) AS row_count, row_count - count(DISTINCT id) AS bad_ids,
       count(DISTINCT natural_key) FILTER (holders > 1) AS repeated_keys,
       row_count - count(DISTINCT natural_key) AS surplus_rows
FROM tables LEFT JOIN counted USING (table_name)
GROUP BY table_name
