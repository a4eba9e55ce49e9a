WITH rosters AS (SELECT p.id, p.name, t.matches_id FROM stored_players p JOIN stored_teams t ON t.id = p.team_id),
links AS (
    SELECT b.id AS delivery_id, i.matches_id, unnest(['batter', 'bowler', 'non_striker']) AS role,
           unnest([batter_id, bowler_id, non_striker_id]) AS old_player_id
    FROM {scored_balls} b JOIN stored_innings i ON i.id = b.inning_id
)
SELECT delivery_id, role, links.matches_id, old_player_id, linked.name,
       (SELECT min(own.id) FROM rosters own WHERE own.matches_id = links.matches_id AND own.name = linked.name)
           AS new_player_id
FROM links JOIN rosters linked ON linked.id = old_player_id
WHERE linked.matches_id <> links.matches_id
