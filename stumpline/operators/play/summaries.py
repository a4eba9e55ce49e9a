"""Aggregations across matches. Balls are pre-aggregated per innings to keep large groups cheap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stumpline.functions.scoring import per_hundred, runs_per_over, sum_columns
from stumpline.model import MatchTables
from stumpline.operators.context import (
    select_matches_with_year,
    select_deliveries,
    select_innings,
    select_overs,
    with_match_columns,
    with_match_id,
)
from stumpline.operators.frames import filter_not_null
from stumpline.operators.lookups import with_name
from stumpline.operators.order_of_play import get_first_n_innings
from stumpline.operators.teams.games import two_sided_matches
from stumpline.operators.totals import NAMED_EXTRAS, ball_totals, with_totals
from stumpline.scale.skew import splittable_join

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The opening phase is the first 30% of the allotted overs, and the closing phase is the last 20%.
PHASE = """
    CASE WHEN over_number IS NULL OR coalesce(overs, 0) <= 0 THEN 'unknown'
         WHEN 10L * over_number < 3L * overs THEN 'opening'
         WHEN 10L * over_number >= 8L * overs THEN 'closing'
         ELSE 'middle' END
"""


def venue_profiles(tables: MatchTables) -> DataFrame:
    """Aggregate first-innings scores and wins after batting first or winning the toss, by venue and format."""
    keys = ["venue", "match_type"]
    first_innings = with_totals(
        tables, get_first_n_innings(tables, 1), "inning_id", ["runs"]
    )
    matches = filter_not_null(
        with_match_columns(tables, first_innings, *keys, "winner_id", "toss_winner_id"),
        *keys,
    )
    matches = with_name(tables, matches, "matches.winner_id", "winner")
    matches = with_name(tables, matches, "matches.toss_winner_id", "toss_winner")
    matches = with_name(tables, matches, "innings.team_id", "batted_first")
    return matches.groupBy(keys).agg(
        F.count("*").alias("match_count"),
        F.avg("runs").alias("avg_first_innings"),
        F.max("runs").alias("max_first_innings"),
        F.count("winner").alias("decided"),
        F.expr("count_if(batted_first = winner) AS bat_first_wins"),
        F.expr("count_if(toss_winner = winner) AS toss_wins"),
    )


def toss_decisions(tables: MatchTables) -> DataFrame:
    """Return match counts and the toss winner's win rate by year, gender, format and toss decision."""
    keys = ["year", "gender", "match_type", "toss_decision"]
    matches = filter_not_null(select_matches_with_year(tables), *keys).select(
        "matches_id", *keys, "toss_winner_id", "winner_id"
    )
    matches = with_name(
        tables, matches, "matches.toss_winner_id", "toss_winner", "inner"
    )
    matches = with_name(tables, matches, "matches.winner_id", "winner")
    counts = matches.groupBy(keys).agg(
        F.count("*").alias("match_count"),
        F.count("winner").alias("decided"),
        F.expr("count_if(toss_winner = winner) AS toss_wins"),
    )
    return counts.withColumn("toss_win_share", F.try_divide("toss_wins", "decided"))


def extras_conceded(tables: MatchTables) -> DataFrame:
    """Return the extras conceded by each fielding team, by year and type."""
    extra_types = [*NAMED_EXTRAS, "other_extras"]
    innings = ball_totals(tables, ["inning_id"], ["balls", *extra_types]).join(
        select_innings(tables), "inning_id"
    )
    innings = with_name(tables, innings, "innings.team_id", "batting", "inner")
    matches = filter_not_null(
        with_match_columns(tables, two_sided_matches(tables), "year"), "year"
    )
    conceded = (
        splittable_join(innings, matches, ["matches_id"])
        .filter("batting IN (team_a, team_b)")
        .groupBy(F.expr("if(batting = team_a, team_b, team_a) AS name"), "year")
        .agg(*sum_columns("balls", *extra_types))
    )
    return conceded.withColumn(
        "extras_per_100", per_hundred(F.expr(" + ".join(extra_types)), "balls")
    )


def dismissal_breakdown(tables: MatchTables) -> DataFrame:
    """Return the count and share of each dismissal kind by format and innings phase."""
    wickets = tables.wickets.selectExpr(
        "delivery_id", "coalesce(kind, 'unknown') AS kind"
    )
    wicket_balls = (
        select_deliveries(tables)
        .join(wickets, "delivery_id")
        .join(select_overs(tables), "over_id")
    )
    counts = (
        filter_not_null(
            with_match_columns(tables, wicket_balls, "match_type", "overs"),
            "match_type",
        )
        .groupBy("match_type", F.expr(PHASE).alias("phase"), "kind")
        .agg(F.count("*").alias("dismissals"))
    )
    phase_total = F.sum("dismissals").over(Window.partitionBy("match_type", "phase"))
    return counts.withColumn("share", F.col("dismissals") / phase_total)


def phase_scoring(tables: MatchTables) -> DataFrame:
    """Aggregate each team's batting in the opening, middle and closing overs of each limited-overs format."""
    measures = ["balls", "illegal_balls", "runs", "wickets", "fours", "sixes"]
    overs = ball_totals(tables, ["over_id"], measures).join(
        select_overs(tables), "over_id"
    )
    innings = with_match_columns(
        tables, select_innings(tables), "gender", "match_type", "overs"
    )
    team_innings = with_name(
        tables,
        filter_not_null(innings, "gender", "match_type"),
        "innings.team_id",
        how="inner",
    )
    phases = (
        overs.join(team_innings, "inning_id")
        .groupBy("name", "gender", "match_type", F.expr(PHASE).alias("phase"))
        .agg(
            F.expr("sum(balls - illegal_balls) AS legal_balls"),
            *sum_columns("runs", "wickets"),
            F.expr("sum(fours + sixes) AS boundaries"),
        )
    )
    return phases.filter("phase <> 'unknown'").withColumn(
        "run_rate", runs_per_over("runs", "legal_balls")
    )


def scoring_cube(tables: MatchTables) -> DataFrame:
    """Aggregate scoring by year, gender and format, with all subtotals.

    `level` is the grouping id, a bitmask of the rolled-up dimensions (year = 4, gender = 2, format = 1). It
    distinguishes a subtotal from a group whose value is null.
    """
    dimensions = ["year", "gender", "match_type"]
    measures = ["balls", "runs", "fours", "sixes"]
    innings = with_match_id(tables, ball_totals(tables, ["inning_id"], measures))
    # Each match belongs to exactly one cell, so match counts are additive and the cube needs no distinct count.
    matches = with_match_columns(
        tables, innings.groupBy("matches_id").agg(*sum_columns(*measures)), *dimensions
    )
    cube = matches.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"),
        F.count("*").alias("match_count"),
        *sum_columns(*measures),
    )
    return cube.select(
        "level",
        *dimensions,
        "match_count",
        *measures,
        per_hundred("runs", "balls").alias("runs_per_100"),
    )


def innings_quantiles(tables: MatchTables, accuracy: int = 1000) -> DataFrame:
    """Return approximate quantiles of innings totals by format and year, with rank error at most 1/`accuracy`."""
    keys = ["match_type", "year"]
    innings = filter_not_null(
        with_match_columns(tables, ball_totals(tables, ["inning_id"], ["runs"]), *keys),
        *keys,
    )
    quantiles = F.percentile_approx("runs", list(QUANTILES.values()), accuracy)
    return innings.groupBy(keys).agg(
        F.count("*").alias("innings_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )
