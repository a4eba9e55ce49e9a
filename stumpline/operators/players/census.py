"""Approximate distinct player counts and the most frequent batter names, computed in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.functions.scoring import sum_columns
from stumpline.model import MatchTables
from stumpline.operators.context import join_deliveries_to_matches
from stumpline.operators.frames import filter_not_null
from stumpline.operators.lookups import with_batter_and_bowler

# 2^15 registers give a standard error of about 0.6% in at most 32 KB.
SKETCH_BITS = 15
SKETCH_COLUMNS = {
    "batters": ["batter"],
    "bowlers": ["bowler"],
    "matchups": ["batter", "bowler"],
}


def player_sketches(tables: MatchTables) -> DataFrame:
    """Count `balls` and build mergeable HyperLogLog sketches of batters, bowlers and matchups per gender and year."""
    keys = ["gender", "year"]
    balls = filter_not_null(join_deliveries_to_matches(tables, *keys), *keys)
    pairs = balls.groupBy(*keys, "batter_id", "bowler_id").agg(
        F.count("*").alias("balls")
    )
    sketches = [
        F.hll_sketch_agg(F.xxhash64(*cols), SKETCH_BITS).alias(name)
        for name, cols in SKETCH_COLUMNS.items()
    ]
    return (
        with_batter_and_bowler(tables, pairs)
        .groupBy(keys)
        .agg(*sum_columns("balls"), *sketches)
    )


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Merge `player_sketches` rows to estimate distinct counts per gender and `period` (a year or 'all')."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in SKETCH_COLUMNS
    ]
    periods = sketches.selectExpr("*", "explode(array(string(year), 'all')) AS period")
    return periods.groupBy("gender", "period").agg(*sum_columns("balls"), *estimates)


def find_frequent_batters(tables: MatchTables, k: int = 1000) -> DataFrame:
    """Return the batter names, at most `k`, that account for at least 1/`k` of all balls faced by named batters.

    Balls must be counted per player id before names are joined. Summing those counts costs no more than sketching
    them and spills to disk instead of using more memory, so `est_balls` is exact.
    """
    names = filter_not_null(tables.players, "name").selectExpr(
        "id AS batter_id", "name"
    )
    counts_by_id = (
        tables.deliveries.groupBy("batter_id").count().join(names, "batter_id")
    )
    counts = counts_by_id.groupBy("name").agg(F.sum("count").alias("est_balls"))
    with_total = counts.withColumn(
        "total_balls", counts.agg(F.sum("est_balls")).scalar()
    )
    return with_total.filter(F.col("est_balls") * k >= F.col("total_balls"))
