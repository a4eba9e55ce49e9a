"""Batter leaderboards by strike rate (runs per hundred balls)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stumpline.functions.scoring import REPORT_YEAR, strike_rate, sum_columns
from stumpline.model import MatchTables
from stumpline.operators.context import (
    join_deliveries_to_matches,
    filter_by_year,
    with_match_columns,
)
from stumpline.operators.frames import filter_not_null, top_n_per_group
from stumpline.operators.lookups import with_player_name
from stumpline.operators.totals import ball_totals
from stumpline.scale.ordered import OrderedGroups


def batter_totals(tables: MatchTables) -> DataFrame:
    """Aggregate `runs` and balls (`atbat`) per batter `name` and `year`.

    Wides count as balls, and batters with a null name form one group. `runs` is null if it is null for every ball.
    """
    balls = filter_not_null(join_deliveries_to_matches(tables, "year"), "year")
    agg_exprs = F.sum("runs_batter").alias("runs"), F.count("*").alias("atbat")
    if "batter" in balls.columns:
        return (
            filter_not_null(balls, "batter_id")
            .groupBy(F.col("batter").alias("name"), "year")
            .agg(*agg_exprs)
        )
    # Pre-aggregating by id reduces the placeholder player to one row per year, which avoids join skew.
    by_id = balls.groupBy("batter_id", "year").agg(*agg_exprs)
    return merge_totals(
        by_id.join(tables.players.selectExpr("id AS batter_id", "name"), "batter_id")
    )


def merge_totals(partial_totals: DataFrame) -> DataFrame:
    """Sum partial `batter_totals` rows by name and year."""
    return partial_totals.groupBy("name", "year").agg(*sum_columns("runs", "atbat"))


def top_batters(totals: DataFrame, year: int = REPORT_YEAR, top: int = 20) -> DataFrame:
    """Return the `top` strike rates for `year` in order, truncating ties at the limit, with no minimum ball count.

    The limit only drops rows that sort after the leaders, so ranking after it gives the same ranks as before it.
    """
    leaders = (
        _with_strike_rate(filter_by_year(totals, year))
        .orderBy(_strike_rate_order())
        .limit(top)
    )
    return _with_rank(leaders).orderBy(_strike_rate_order())


def top_batters_by_year(totals: DataFrame, top: int = 20) -> DataFrame:
    """Return the `top_batters` rows for every year."""
    return _with_rank(
        top_n_per_group(_with_strike_rate(totals), ["year"], _strike_rate_order(), top)
    )


def rank_batters(totals: DataFrame) -> DataFrame:
    """Add each batter's strike rate `rank` within the year. Ties share a rank and leave a gap."""
    return (
        OrderedGroups.of(_with_strike_rate(totals), ["year"], _strike_rate_order())
        .with_rank("rank", ["strike_rate"])
        .rows
    )


def qualified_leaders(
    tables: MatchTables, min_balls: int = 30, top: int = 10
) -> DataFrame:
    """Return the `top` batters per year, gender and format who faced at least `min_balls` balls, excluding wides."""
    group_keys = ["year", "gender", "match_type"]
    innings = ball_totals(
        tables, ["inning_id", "batter_id"], ["batter_runs", "balls", "wide_balls"]
    )
    qualified = (
        with_player_name(
            tables,
            filter_not_null(
                with_match_columns(tables, innings, *group_keys), *group_keys
            ),
            "batter",
        )
        .groupBy(*group_keys, "name")
        .agg(
            F.sum("batter_runs").alias("runs"),
            F.expr("sum(balls - wide_balls) AS balls_faced"),
        )
        .filter(F.col("balls_faced") >= min_balls)
        .withColumn("strike_rate", strike_rate("runs", "balls_faced"))
    )
    return top_n_per_group(
        qualified, group_keys, [F.desc("strike_rate"), F.desc("runs"), "name"], top
    )


def _with_strike_rate(totals: DataFrame) -> DataFrame:
    return totals.withColumn("strike_rate", strike_rate("runs", "atbat"))


def _strike_rate_order() -> list[Column]:
    """Return the leaderboard sort order. Null strike rates sort first so that they are noticed."""
    return [F.desc_nulls_first("strike_rate"), F.asc_nulls_last("name")]


def _with_rank(leaders: DataFrame) -> DataFrame:
    return leaders.withColumn(
        "rank",
        F.rank().over(Window.partitionBy("year").orderBy(_strike_rate_order()[0])),
    )
