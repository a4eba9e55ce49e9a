SELECT b.id AS delivery_id, b.matches_id, inning_id, over_number, year, gender, match_type,
       batting.name AS batting_team, batter.name AS batter, bowler.name AS bowler, partner.name AS non_striker,
       runs_batter, runs_extras, runs AS total_runs
FROM {match_balls} b
JOIN stored_players batter ON batter.id = b.batter_id
LEFT JOIN stored_players bowler ON bowler.id = b.bowler_id
LEFT JOIN stored_players partner ON partner.id = b.non_striker_id
LEFT JOIN stored_teams batting ON batting.id = b.team_id
