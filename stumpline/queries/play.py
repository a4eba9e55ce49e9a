"""Queries on the course of play, within innings and across matches.

Ids define the order of play. A ball's runs are runs off the bat plus extras, with nulls treated as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stumpline.operators.play import innings, summaries
from stumpline.queries.inputs import get_output_folder, stored_tables


def delivery_context(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write `delivery_context`, a denormalised ball-by-ball table with names resolved, partitioned by year.

    A ball is included if its batter row, over, innings and match exist. Any other unresolved name is null.
    Rerunning overwrites the table.
    """
    context_df = innings.delivery_context(stored_tables(spark, data_dir))
    folder = get_output_folder(spark, output, "context").publish(
        {"delivery_context": context_df}, partition_by="year"
    )
    return folder.read("delivery_context")


def innings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs, wickets, balls and run rate of every innings.

    Every innings has a row, with zeros if it has no balls. `legal_balls` excludes wides and no-balls, and
    `run_rate` is runs per six legal balls.
    """
    return innings.innings_totals(stored_tables(spark, data_dir))


def over_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative score and wickets after each over of every innings.

    One row per over, sequenced by id because over numbers may be missing or duplicated.
    """
    return innings.over_progression(stored_tables(spark, data_dir))


def chase_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs needed, balls left and required rate after each ball of every limited-overs chase.

    One row per ball of a match's second innings. `target` is the first-innings total plus one, ignoring rain-rule
    adjustments. `required_rate` is per six balls, and null when no balls remain.
    """
    return innings.chase_progress(stored_tables(spark, data_dir))


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partnerships in every innings, with their batters, runs and the score at each fall of wicket.

    A partnership ends on a ball with a wicket, and is `unbroken` if the innings ends first. Its batters are the two
    on its first ball, and its runs include extras.
    """
    return innings.partnerships(stored_tables(spark, data_dir))


def venue_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise first-innings scores and the advantage of batting first or winning the toss, by venue and format.

    Only matches with an innings are included. `bat_first_wins` and `toss_wins` are out of the `decided` matches.
    """
    return summaries.venue_profiles(stored_tables(spark, data_dir))


def toss_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise whether toss winners chose to bat or field, and how often they went on to win.

    One row per year, gender, format and decision. `toss_win_share` is out of the `decided` matches.
    """
    return summaries.toss_decisions(stored_tables(spark, data_dir))


def phase_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's run rate, boundaries and wickets lost in the opening, middle and closing overs.

    One row per team, gender, limited-overs format and phase. Phases are defined as in `dismissal_breakdown`.
    """
    return summaries.phase_scoring(stored_tables(spark, data_dir))


def extras_conceded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extras conceded by each fielding team, by year and type.

    The fielding team is whichever of a match's two teams is not batting. Types other than the four standard ones
    are grouped into `other_extras`.
    """
    return summaries.extras_conceded(stored_tables(spark, data_dir))


def dismissal_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dismissals by kind for each format and innings phase.

    The first 30% of the allotted overs are 'opening', the last 20% 'closing' and the rest 'middle'; without an over
    limit or an over number the phase is 'unknown'. `share` is each kind's proportion within its format and phase.
    """
    return summaries.dismissal_breakdown(stored_tables(spark, data_dir))


def scoring_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scoring by year, gender and format, with every subtotal and the grand total.

    `level` is a grouping id that distinguishes subtotals from groups with a null key: it adds 4 if year is rolled
    up, 2 if gender is and 1 if format is.
    """
    return summaries.scoring_cube(stored_tables(spark, data_dir))


def approx_innings_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of innings totals for each format and year.

    Each of `p10`, `p50`, `p90` and `p99` is an observed total with a relative rank error of at most 0.001. Innings
    without balls are excluded.
    """
    return summaries.innings_quantiles(stored_tables(spark, data_dir))
