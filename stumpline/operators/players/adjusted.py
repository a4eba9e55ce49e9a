"""Strike rates adjusted for the quality of the bowlers faced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.functions.scoring import strike_rate, sum_columns
from stumpline.model import MatchTables
from stumpline.operators.frames import filter_not_null
from stumpline.operators.lookups import with_batter_and_bowler
from stumpline.scale.scratch import stash
from stumpline.scale.skew import find_hot_keys, salted_join, splittable_join

PAIR = ("batter", "bowler")
CHECKPOINT_INTERVAL = 3


def opponent_adjusted_batting(
    tables: MatchTables, iterations: int = 10, prior_balls: int = 60
) -> DataFrame:
    """Return each batter's `strike_rate` and the `adjusted_strike_rate` expected against an average bowler.

    Runs per ball are modelled as the global mean plus batter and bowler effects, fitted by alternating least squares.
    Adding `prior_balls` average balls to every player shrinks small samples towards the mean. The fit reads one row
    per batter-bowler pair rather than per ball, and Spark reuses the shuffle of those rows between checkpoints.
    """
    pairs = stash(_aggregate_pair_totals(tables))
    mean = pairs.agg(F.sum("runs") / F.sum("balls")).first()[0] or 0.0
    hot_players = {role: find_hot_keys(pairs, role) for role in PAIR}
    effect = F.sum(F.col("runs") - F.col("balls") * (mean + F.col("effect"))) / (
        F.sum("balls") + prior_balls
    )

    def join_effects(effects: DataFrame, role: str) -> DataFrame:
        return salted_join(pairs, effects, role, hot_players[role], "inner")

    with_bowler_effect = pairs.withColumn("effect", F.lit(0.0))
    for i in range(1, iterations):
        batter_effects = with_bowler_effect.groupBy("batter").agg(
            effect.alias("effect")
        )
        with_batter_effect = join_effects(
            batter_effects if i % CHECKPOINT_INTERVAL else stash(batter_effects),
            "batter",
        )
        with_bowler_effect = join_effects(
            with_batter_effect.groupBy("bowler").agg(effect.alias("effect")), "bowler"
        )
    batters = with_bowler_effect.groupBy("batter").agg(
        *sum_columns("balls"),
        strike_rate(F.sum("runs"), F.sum("balls")).alias("strike_rate"),
        (100 * (mean + effect)).alias("adjusted_strike_rate"),
    )
    return (
        tables.players.selectExpr("id AS batter", "name")
        .join(batters, "batter")
        .drop("batter")
    )


def _aggregate_pair_totals(tables: MatchTables) -> DataFrame:
    """Sum `balls` and `runs` per `batter` and `bowler`, keying each name by its lowest player id for faster joins."""
    players = tables.players.select("id", "name")
    canonical_ids = players.groupBy("name").agg(F.min("id").alias("lowest_id"))
    id_mapping = stash(
        splittable_join(players, canonical_ids, ["name"]).selectExpr(
            "id", "lowest_id AS name"
        )
    )
    balls_by_id = filter_not_null(tables.deliveries, "runs_batter").groupBy(
        "batter_id", "bowler_id"
    )
    totals = balls_by_id.agg(
        F.count("*").alias("balls"), F.sum("runs_batter").alias("runs")
    )
    pairs = with_batter_and_bowler(tables.replace(players=id_mapping), totals)
    return pairs.groupBy(*PAIR).agg(*sum_columns("balls", "runs"))
