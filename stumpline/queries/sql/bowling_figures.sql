WITH balls AS (
    SELECT inning_id, over_id, p.name, legal,
           coalesce(runs_batter, 0) + (
               SELECT coalesce(sum(x.count), 0) FROM stored_extras x
               WHERE x.delivery_id = b.id AND x.extra_type IN ('wides', 'noballs')) AS conceded,
           (SELECT count(*) FROM {bowler_wickets} w WHERE w.delivery_id = b.id) AS taken
    FROM {scored_balls} b JOIN stored_players p ON p.id = bowler_id
    WHERE inning_id IS NOT NULL AND p.name IS NOT NULL
),
overs AS (
    SELECT inning_id, name, over_id, count(*) FILTER (legal) AS legal, sum(conceded) AS conceded, sum(taken) AS taken
    FROM balls GROUP BY ALL
)
SELECT inning_id, name, sum(legal)::BIGINT AS legal_balls, sum(conceded)::BIGINT AS runs_conceded,
       count(*) FILTER (legal >= 6 AND conceded = 0) AS maidens, sum(taken)::BIGINT AS wickets,
       6 * runs_conceded / nullif(legal_balls, 0) AS economy
FROM overs
GROUP BY inning_id, name
