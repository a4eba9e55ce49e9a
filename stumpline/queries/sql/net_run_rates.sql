WITH bowled_out AS (
    SELECT inning_id
    FROM (SELECT DISTINCT delivery_id, player_out_id FROM stored_wickets WHERE kind IS DISTINCT FROM 'retired hurt') w
    JOIN {scored_balls} b ON b.id = w.delivery_id
    GROUP BY inning_id HAVING count(*) >= 10
), innings AS (
    SELECT g.matches_id, g.event_name, g.year, g.gender, team, runs,
           CASE WHEN t.inning_id IN (FROM bowled_out) THEN overs
                ELSE legal_balls / CASE WHEN balls_per_over > 0 THEN balls_per_over ELSE 6 END END AS overs_used
    FROM {innings_totals} t
    JOIN {games} g ON g.matches_id = t.matches_id AND team IN (team_a, team_b)
    JOIN stored_matches m ON m.id = t.matches_id
    WHERE innings_no <= 2 AND overs > 0 AND g.event_name IS NOT NULL AND g.year IS NOT NULL AND g.gender IS NOT NULL
      AND t.inning_id IN (SELECT inning_id FROM {scored_balls})
      AND m.id NOT IN (SELECT matches_id FROM stored_outcomes WHERE method IS NOT NULL)
      AND (winner IS NOT NULL OR m.id IN (SELECT matches_id FROM stored_outcomes WHERE result = 'tie'))
)
SELECT own.event_name, own.year, own.gender, own.team AS name, count(*) AS games,
       sum(own.runs)::BIGINT AS runs_for, sum(own.overs_used) AS overs_faced,
       sum(opponent.runs)::BIGINT AS runs_against, sum(opponent.overs_used) AS overs_bowled,
       runs_for / nullif(overs_faced, 0) - runs_against / nullif(overs_bowled, 0) AS net_run_rate
FROM innings own
JOIN innings opponent ON opponent.matches_id = own.matches_id AND opponent.team <> own.team
GROUP BY 1, 2, 3, 4
