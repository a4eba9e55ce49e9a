WITH balls AS (
    SELECT b.*, batter.name AS batter, partner.name AS partner, sum(runs) OVER so_far AS score,
           1 + count(*) FILTER (wickets > 0) OVER earlier AS partnership_no
    FROM {scored_balls} b
    LEFT JOIN stored_players batter ON batter.id = b.batter_id
    LEFT JOIN stored_players partner ON partner.id = b.non_striker_id
    WHERE inning_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY inning_id ORDER BY b.id),
           earlier AS (PARTITION BY inning_id ORDER BY b.id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT inning_id, partnership_no::INT AS partnership_no, first(batter ORDER BY id) AS batter_a,
       first(partner ORDER BY id) AS batter_b, sum(runs)::BIGINT AS runs, count(*) AS balls,
       last(score ORDER BY id)::BIGINT AS end_score, last(wickets ORDER BY id) = 0 AS unbroken
FROM balls
GROUP BY ALL
