"""Innings totals, over-by-over progression, partnerships and chase state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.functions.scoring import (
    BALLS_PER_OVER,
    ball_runs,
    runs_per_over,
    sum_columns,
)
from stumpline.model import BALL_ROLES, MatchTables, table_columns
from stumpline.operators.context import (
    join_parents,
    select_deliveries,
    select_innings,
    select_overs,
    join_via_overs,
    with_inning_id,
    with_match_columns,
)
from stumpline.operators.lookups import with_lookup_values, with_name
from stumpline.operators.order_of_play import (
    balls_in_order,
    innings_in_order,
    get_first_n_innings,
    overs_in_order,
)
from stumpline.operators.totals import with_events, with_totals
from stumpline.scale.scratch import stash


def innings_totals(tables: MatchTables) -> DataFrame:
    """Return the totals for every innings, including those with no balls or no parent match."""
    numbered_innings = innings_in_order(tables).with_row_number("innings_no").rows
    innings = with_name(tables, numbered_innings, "innings.team_id", "team")
    totals = with_totals(
        tables,
        innings,
        "inning_id",
        ["runs", "extra_runs", "balls", "illegal_balls", "wickets"],
    )
    return totals.selectExpr(
        "inning_id",
        "matches_id",
        "int(innings_no) AS innings_no",
        "team",
        "runs",
        "extra_runs",
        "wickets",
        "balls - illegal_balls AS legal_balls",
    ).withColumn("run_rate", runs_per_over("runs", "legal_balls"))


def over_progression(tables: MatchTables) -> DataFrame:
    """Return each over with its `runs`, `wickets` and the running totals for the innings."""
    overs = overs_in_order(
        tables,
        with_totals(tables, select_overs(tables), "over_id", ["runs", "wickets"]),
    )
    return overs.with_running_sums(
        total_runs=F.col("runs"), total_wickets=F.col("wickets")
    ).rows


def limited_overs_innings(tables: MatchTables) -> DataFrame:
    """Return each limited-overs match with its `overs`, `year`, and `first_innings` and `second_innings` ids."""
    innings_pairs = (
        get_first_n_innings(tables, 2)
        .groupBy("matches_id")
        .agg(
            F.min("inning_id").alias("first_innings"),
            F.expr("max(if(rank = 2, inning_id, NULL)) AS second_innings"),
        )
    )
    return with_match_columns(tables, innings_pairs, "overs", "year").filter(
        "overs > 0"
    )


def first_innings_overs(tables: MatchTables, limit: int | None = None) -> DataFrame:
    """Return per-over state and `final_total` of limited-overs first innings, optionally filtered by overs `limit`."""
    innings = limited_overs_innings(tables).selectExpr(
        "first_innings AS inning_id", "overs", "year"
    )
    if limit is not None:
        innings = innings.filter(F.col("overs") == limit)
    overs = with_totals(
        tables,
        select_overs(tables).join(innings, "inning_id"),
        "over_id",
        ["runs", "wickets"],
    )
    return (
        overs_in_order(tables, overs)
        .with_running_sums(
            overs_bowled=F.lit(1),
            total_runs=F.col("runs"),
            total_wickets=F.col("wickets"),
        )
        .with_group_sums(final_total=F.col("runs"))
        .rows
    )


def chases(tables: MatchTables) -> DataFrame:
    """Return each limited-overs second innings with its `target`: first-innings runs plus one, not rain-adjusted."""
    matches = limited_overs_innings(tables).filter("second_innings IS NOT NULL")
    totals = with_totals(
        tables,
        matches.withColumnRenamed("first_innings", "inning_id"),
        "inning_id",
        ["runs"],
    )
    return totals.selectExpr(
        "second_innings AS inning_id",
        "matches_id",
        "overs",
        "year",
        "runs + 1 AS target",
    )


def build_chase_states(tables: MatchTables, chases: DataFrame) -> DataFrame:
    """Return one row per ball of `chases`, with the chase state after that ball and all columns of `chases`."""
    balls = join_via_overs(
        tables,
        select_deliveries(tables),
        lambda df: df.join(chases, "inning_id", "left_semi"),
    )
    running_totals = (
        balls_in_order(
            tables, _with_runs_and_events(tables, balls, ["illegal_balls", "wickets"])
        )
        .with_running_sums(
            score=F.col("runs"),
            wickets_down=F.col("wickets"),
            legal_balls=1 - F.col("illegal_balls"),
        )
        .rows.select("delivery_id", "inning_id", "score", "wickets_down", "legal_balls")
    )
    states = running_totals.join(chases, "inning_id").selectExpr(
        "*",
        f"greatest({BALLS_PER_OVER} * bigint(overs) - legal_balls, 0) AS balls_left",
        "greatest(target - score, 0) AS runs_needed",
    )
    return states.withColumn(
        "required_rate", runs_per_over("runs_needed", "balls_left")
    )


def chase_progress(tables: MatchTables) -> DataFrame:
    """Return the state of every limited-overs chase after each ball."""
    return build_chase_states(tables, stash(chases(tables))).select(
        "delivery_id",
        "matches_id",
        "target",
        "score",
        "wickets_down",
        "balls_left",
        "runs_needed",
        "required_rate",
    )


def partnerships(tables: MatchTables) -> DataFrame:
    """Split innings into partnerships after each ball with a wicket, taking the batters from each one's first ball."""
    batter_cols = ["batter_id", "non_striker_id"]
    balls = _with_runs_and_events(
        tables,
        with_inning_id(tables, select_deliveries(tables)),
        ["wickets"],
        *batter_cols,
    )
    partnership_totals = (
        balls_in_order(tables, balls)
        .with_running_sums(falls=F.expr("int(wickets > 0)"), score=F.col("runs"))
        .rows.groupBy(
            "inning_id", F.expr("int(falls + int(wickets = 0)) AS partnership_no")
        )
        .agg(
            *(F.min_by(column, "delivery_id").alias(column) for column in batter_cols),
            *sum_columns("runs"),
            F.count("*").alias("balls"),
            F.max_by("score", "delivery_id").alias("end_score"),
            (F.max("wickets") == 0).alias("unbroken"),
        )
    )
    named_df = with_name(tables, partnership_totals, "deliveries.batter_id", "batter_a")
    return with_name(tables, named_df, "deliveries.non_striker_id", "batter_b").select(
        "inning_id",
        "partnership_no",
        "batter_a",
        "batter_b",
        "runs",
        "balls",
        "end_score",
        "unbroken",
    )


def delivery_context(tables: MatchTables) -> DataFrame:
    """Return one denormalized row per ball whose batter, over, innings and match rows all exist."""
    innings = with_match_columns(
        tables, select_innings(tables), "year", "gender", "match_type"
    )
    innings = with_name(tables, innings, "innings.team_id", "batting_team")
    balls = tables.deliveries.select(table_columns("deliveries"))
    balls = join_via_overs(
        tables, balls, lambda overs: join_parents(tables, overs, innings, "inning_id")
    )
    # The struct distinguishes a player with a null name from an unmatched foreign key.
    players = tables.players.select("id", F.struct("name"))
    named_df = with_lookup_values(
        tables,
        balls,
        "deliveries",
        players,
        {f"{role}_id": role for role in BALL_ROLES},
    )
    return named_df.filter("batter IS NOT NULL").select(
        F.col("id").alias("delivery_id"),
        "matches_id",
        "inning_id",
        "over_number",
        "year",
        "gender",
        "match_type",
        "batting_team",
        *(F.col(f"{role}.name").alias(role) for role in BALL_ROLES),
        "runs_batter",
        "runs_extras",
        ball_runs().alias("total_runs"),
    )


def _with_runs_and_events(
    tables: MatchTables, balls: DataFrame, events: list[str], *keep_cols: str
) -> DataFrame:
    """Add `runs` and `events` to `balls`, pruning unneeded columns before the shuffle and sort."""
    return with_events(
        tables,
        balls.select("inning_id", "delivery_id", *keep_cols, ball_runs().alias("runs")),
        events,
    )
