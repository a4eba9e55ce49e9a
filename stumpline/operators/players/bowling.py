"""Bowling figures, leading wicket-takers and batter-bowler matchups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.functions.scoring import (
    BALLS_PER_OVER,
    BOWLER_WICKET_KINDS,
    runs_per_over,
    strike_rate,
    sum_columns,
)
from stumpline.model import MatchTables
from stumpline.operators.context import (
    select_deliveries,
    with_inning_id,
    with_match_columns,
)
from stumpline.operators.frames import filter_not_null, union_by_name, top_n_per_group
from stumpline.operators.lookups import (
    with_batter_and_bowler,
    with_name,
    with_player_name,
)
from stumpline.operators.totals import ball_totals

BOWLING_MEASURES = (
    "balls",
    "batter_runs",
    "illegal_balls",
    "bowler_extras",
    "bowler_wickets",
)


def bowling_figures(tables: MatchTables) -> DataFrame:
    """Return figures per innings and bowler. Runs conceded exclude byes and leg byes, and wickets exclude run-outs."""
    # Several player rows can share a bowler's name, so aggregate overs by name before identifying maidens.
    totals_by_id = with_inning_id(
        tables, ball_totals(tables, ["over_id", "bowler_id"], BOWLING_MEASURES)
    )
    overs = _aggregate_figures_by_name(tables, totals_by_id, "inning_id", "over_id")
    is_maiden = (F.col("legal_balls") >= BALLS_PER_OVER) & (F.col("runs_conceded") == 0)
    figures = overs.groupBy("inning_id", "name").agg(
        *sum_columns("legal_balls", "runs_conceded"),
        F.count_if(is_maiden).alias("maidens"),
        *sum_columns("wickets"),
    )
    return figures.withColumn("economy", runs_per_over("runs_conceded", "legal_balls"))


def bowling_leaders(tables: MatchTables, top: int = 20) -> DataFrame:
    """Return the `top` wicket-takers per year and gender, with their economy and best figures in an innings."""
    keys = ["year", "gender"]
    best_figures = F.max(
        F.struct("wickets", (-F.col("runs_conceded")).alias("runs_saved"))
    )
    totals_by_id = with_match_columns(
        tables, ball_totals(tables, ["inning_id", "bowler_id"], BOWLING_MEASURES), *keys
    )
    yearly_totals = (
        _aggregate_figures_by_name(
            tables, filter_not_null(totals_by_id, *keys), *keys, "inning_id"
        )
        .groupBy(*keys, "name")
        .agg(
            *sum_columns("wickets", "runs_conceded", "legal_balls"),
            runs_per_over(F.sum("runs_conceded"), F.sum("legal_balls")).alias(
                "economy"
            ),
            best_figures["wickets"].alias("best_wickets"),
            (-best_figures["runs_saved"]).alias("best_runs"),
        )
    )
    return top_n_per_group(
        yearly_totals.filter("wickets > 0"),
        keys,
        [F.desc("wickets"), "runs_conceded", "name"],
        top,
    )


def matchups(tables: MatchTables) -> DataFrame:
    """Return head-to-head totals per batter and bowler, including the batter's dismissals credited to that bowler."""
    keys = ["batter_id", "bowler_id"]
    wickets = tables.wickets.filter(F.col("kind").isin(*BOWLER_WICKET_KINDS)).select(
        "delivery_id", "player_out_id"
    )
    wicket_balls = (
        select_deliveries(tables)
        .select("delivery_id", *keys)
        .join(wickets, "delivery_id")
    )
    named_df = with_name(
        tables, wicket_balls, "wickets.player_out_id", "player_out", "inner"
    )
    dismissals = named_df.drop("player_out_id").distinct()

    combined_df = union_by_name(
        [
            ball_totals(tables, keys, ["balls", "batter_runs", "fours", "sixes"]),
            dismissals,
        ]
    )
    matchup_totals = (
        with_batter_and_bowler(tables, combined_df)
        .groupBy("batter", "bowler")
        .agg(
            *sum_columns("balls"),
            F.sum("batter_runs").alias("runs"),
            F.expr("sum(fours + sixes) AS boundaries"),
            F.expr("count_if(player_out = batter) AS dismissals"),
        )
    )
    return matchup_totals.withColumn("strike_rate", strike_rate("runs", "balls"))


def _aggregate_figures_by_name(
    tables: MatchTables, totals_by_id: DataFrame, *keys: str
) -> DataFrame:
    """Aggregate measures per bowler id into bowling figures grouped by `keys` and `name`."""
    return (
        with_player_name(tables, totals_by_id, "bowler")
        .groupBy(*keys, "name")
        .agg(
            F.expr("sum(balls - illegal_balls) AS legal_balls"),
            F.expr("sum(batter_runs + bowler_extras) AS runs_conceded"),
            F.sum("bowler_wickets").alias("wickets"),
        )
    )
