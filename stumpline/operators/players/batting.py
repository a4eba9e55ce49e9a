"""Batting scorecards, career statistics and rolling form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.functions.scoring import strike_rate, sum_columns
from stumpline.model import MatchTables
from stumpline.operators.context import with_match_columns
from stumpline.operators.frames import filter_not_null, union_by_name
from stumpline.operators.lookups import with_player_name
from stumpline.operators.totals import (
    BALL_MEASURES,
    ball_totals,
    get_innings_join_key,
    roll_up,
)
from stumpline.scale.ordered import OrderedGroups
from stumpline.scale.skew import salted_join

SCORECARD_MEASURES = ("runs", "balls_faced", "fours", "sixes")


def scorecards(tables: MatchTables) -> DataFrame:
    """Return one row per innings and player who batted, was the non-striker or was dismissed in it.

    `how_out` is the dismissal kind from the player's first wicket row.
    """
    dismissal_kinds = tables.wickets.selectExpr("id AS wicket_id", "kind AS how_out")
    cards = salted_join(
        _aggregate_scorecards(tables),
        dismissal_kinds,
        "wicket_id",
        hot_keys={},
        how="left",
    )
    return cards.select(
        "inning_id", "name", *SCORECARD_MEASURES, "dismissed", "how_out"
    )


def careers(tables: MatchTables) -> DataFrame:
    """Return each batter's career statistics by gender and format."""
    cards = filter_not_null(
        with_match_columns(
            tables, _aggregate_scorecards(tables), "gender", "match_type"
        ),
        "gender",
        "match_type",
    )
    totals = cards.groupBy("name", "gender", "match_type").agg(
        F.count("*").alias("innings_batted"),
        F.count_if("dismissed").alias("outs"),
        *sum_columns("runs", "balls_faced"),
        F.max("runs").alias("high_score"),
        F.count_if(F.col("runs").between(50, 99)).alias("fifties"),
        F.count_if(F.col("runs") >= 100).alias("hundreds"),
    )
    return totals.withColumns(
        {
            "average": F.try_divide("runs", "outs"),
            "strike_rate": strike_rate("runs", "balls_faced"),
        }
    )


def batter_innings(tables: MatchTables) -> DataFrame:
    """Return `runs` and `balls` (including wides) per batter `name` and `inning_id`."""
    totals_by_id = ball_totals(
        tables, ["inning_id", "batter_id"], ["batter_runs", "balls"]
    )
    named_df = with_player_name(tables, totals_by_id, "batter").withColumnRenamed(
        "batter_runs", "runs"
    )
    return named_df.groupBy("name", "inning_id").agg(*sum_columns("runs", "balls"))


def rolling_form(tables: MatchTables) -> DataFrame:
    """Number each batter's innings by date, adding cumulative career runs and rolling five-innings statistics."""
    innings = filter_not_null(
        with_match_columns(tables, batter_innings(tables), "match_date"), "match_date"
    ).drop("matches_id")
    form = (
        OrderedGroups.of(innings, ["name"], ["match_date", "inning_id"])
        .with_running_sums(innings_no=F.lit(1), career_runs=F.col("runs"))
        .moving_sums(
            "innings_no", 5, last5_runs=F.col("runs"), last5_balls=F.col("balls")
        )
    )
    columns = [
        "name",
        "inning_id",
        "match_date",
        "innings_no",
        "runs",
        "balls",
        "career_runs",
        "last5_runs",
    ]
    return form.select(
        *columns, strike_rate("last5_runs", "last5_balls").alias("last5_strike_rate")
    )


def _aggregate_scorecards(tables: MatchTables) -> DataFrame:
    """Aggregate scorecard measures per innings and batter, with `dismissed` and the first `wicket_id`."""
    key = get_innings_join_key(tables)
    balls = tables.deliveries.selectExpr(
        key,
        "batter_id",
        "non_striker_id",
        "runs_batter AS runs",
        "1 AS balls_faced",
        *(f"{BALL_MEASURES[name]} AS {name}" for name in ("fours", "sixes")),
    )
    wides = (
        tables.extras.filter("extra_type = 'wides'")
        .selectExpr("delivery_id", "-1 AS balls_faced")
        .distinct()
    )
    wickets = tables.wickets.selectExpr(
        "delivery_id", "id AS wicket_id", "player_out_id"
    )
    # Subtract wides from the striker's balls faced, and attribute each wicket to the dismissed player.
    events = (
        tables.deliveries.selectExpr(
            "id AS delivery_id", key, "batter_id AS striker_id"
        )
        .join(union_by_name([wides, wickets]), "delivery_id")
        .selectExpr(
            key,
            "if(wicket_id IS NULL, striker_id, player_out_id) AS batter_id",
            "balls_faced",
            "wicket_id",
        )
    )
    agg_exprs = [
        *sum_columns(*SCORECARD_MEASURES),
        F.min("wicket_id").alias("wicket_id"),
    ]
    pairs = roll_up(
        tables,
        union_by_name([balls, events]),
        ["inning_id", "batter_id", "non_striker_id"],
        agg_exprs,
    )
    batters = pairs.selectExpr(
        "*", "explode(array(true, false)) AS on_strike"
    ).selectExpr(
        "inning_id",
        "if(on_strike, batter_id, non_striker_id) AS batter_id",
        *(
            f"if(on_strike, {name}, NULL) AS {name}"
            for name in (*SCORECARD_MEASURES, "wicket_id")
        ),
    )
    cards = (
        with_player_name(tables, batters, "batter")
        .groupBy("inning_id", "name")
        .agg(*agg_exprs)
    )
    return cards.fillna(0, list(SCORECARD_MEASURES)).withColumn(
        "dismissed", F.col("wicket_id").isNotNull()
    )
