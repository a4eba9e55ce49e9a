WITH balls AS {match_balls},
described AS (
    SELECT m.id AS matches_id, match_date, venue, gender, match_type,
           (SELECT list(DISTINCT name ORDER BY name) FROM stored_teams t WHERE t.matches_id = m.id) AS names,
           (SELECT coalesce(sum(runs), 0) FROM balls b WHERE b.matches_id = m.id) AS runs,
           (SELECT count(*) FROM stored_teams t WHERE t.matches_id = m.id) AS n_teams,
           (SELECT count(*) FROM stored_players p JOIN stored_teams t ON t.id = p.team_id WHERE t.matches_id = m.id)
               AS n_players,
           (SELECT count(*) FROM stored_innings i WHERE i.matches_id = m.id) AS n_innings,
           (SELECT count(*) FROM balls b WHERE b.matches_id = m.id) AS n_deliveries,
           (SELECT coalesce(sum(wickets), 0)::BIGINT FROM balls b WHERE b.matches_id = m.id) AS n_wickets,
           (SELECT count(*) FROM stored_extras x JOIN balls b ON b.id = x.delivery_id WHERE b.matches_id = m.id)
               AS n_extras
    FROM stored_matches m
)
SELECT matches_id,
       min(matches_id) OVER (PARTITION BY match_date, venue, gender, match_type, names, n_deliveries, runs) AS kept_id,
       n_teams, n_players, n_innings, n_deliveries, n_wickets, n_extras
FROM described
WHERE match_date IS NOT NULL AND n_teams > 0
QUALIFY matches_id <> kept_id
