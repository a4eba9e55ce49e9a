"""Queries on batters and bowlers. Players are keyed by exact name, so namesakes merge and spelling variants do not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stumpline.functions.scoring import REPORT_YEAR
from stumpline.operators.context import filter_tables_by_year
from stumpline.operators.players import (
    adjusted,
    batting,
    bowling,
    census,
    feats,
    intervals,
    spells,
    strike_rates,
    styles,
)
from stumpline.queries.inputs import get_output_folder, stored_tables
from stumpline.scale.sizing import scale_tasks_for


def batter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total runs and balls per batter and year.

    `atbat` counts every ball, including wides. `runs` is null if runs are null for all of those balls.
    """
    return strike_rates.batter_totals(stored_tables(spark, data_dir))


def strike_rate_leaders(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, top: int = 20
) -> DataFrame:
    """Return the batters with the highest strike rate in `year`.

    Strike rate is runs off the bat per 100 balls, including wides, with no minimum ball count. Returns only the
    first `top` rows, in order, with null rates first. Ties share a `rank` and are sorted by name.
    """
    tables = filter_tables_by_year(stored_tables(spark, data_dir), year)
    return strike_rates.top_batters(strike_rates.batter_totals(tables), year, top)


def batter_season_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all batters by strike rate within each year, giving the full ranking behind `strike_rate_leaders`.

    Ties share a `rank` and leave a gap. Null rates rank first.
    """
    return strike_rates.rank_batters(batter_totals(spark, data_dir))


def qualified_strike_rate_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 batters by strike rate per year, gender and format, with a minimum of 30 balls faced.

    Unlike in `strike_rate_leaders`, balls faced exclude wides. Ties are broken by most runs, then by name.
    """
    return strike_rates.qualified_leaders(stored_tables(spark, data_dir))


def batting_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batting scorecard of every innings: each batter's runs, balls, boundaries and dismissal.

    One row per innings and player who faced a ball, was the non-striker or was dismissed. Balls faced exclude
    wides. `how_out` is the dismissal kind from the player's first wicket row.
    """
    return batting.scorecards(stored_tables(spark, data_dir))


def batting_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's career runs, average, strike rate, best score and milestones by gender and format.

    Aggregates `batting_scorecards`. `average` is runs per dismissal, and hundreds are not also counted as fifties.
    """
    return batting.careers(stored_tables(spark, data_dir))


def batter_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's cumulative career runs and form over a rolling five-innings window.

    One row per batter and innings in which they faced a ball, sequenced by date and then innings id, across all
    teams and formats. Wides count as balls.
    """
    return batting.rolling_form(stored_tables(spark, data_dir))


def fastest_fifties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every fifty within its format by the number of balls taken.

    `delivery_id` is the ball on which the batter's runs in the innings first reached fifty, and `balls_taken`
    excludes wides. Ties share a `rank`.
    """
    return feats.rank_fastest_to_milestone(stored_tables(spark, data_dir), milestone=50)


def hat_tricks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every streak in which a bowler took wickets with three or more consecutive deliveries.

    A streak must fall within one innings, but may span the bowler's overs. Run-outs do not count.
    """
    return feats.hat_tricks(stored_tables(spark, data_dir))


def player_of_match_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 players by player-of-the-match awards for each year and gender."""
    return feats.award_leaders(stored_tables(spark, data_dir))


def bowling_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bowling figures of every innings: each bowler's balls, maidens, runs conceded and wickets.

    Wides and no-balls are not legal balls, and their runs count as conceded; byes and leg byes do not. A maiden is
    an over with six legal balls by the bowler and no runs conceded. Only dismissals credited to the bowler count.
    `economy` is runs conceded per six legal balls.
    """
    return bowling.bowling_figures(stored_tables(spark, data_dir))


def bowling_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 wicket-takers for each year and gender, with economy and best figures.

    Aggregates `bowling_figures`. Ties are broken by fewest runs conceded, both for the ranking and the best innings.
    """
    return bowling.bowling_leaders(stored_tables(spark, data_dir))


def batter_bowler_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's head-to-head record against every bowler they have faced.

    Wides count as balls. `dismissals` counts the balls on which the bowler is credited with this batter's wicket.
    """
    return bowling.matchups(stored_tables(spark, data_dir))


def player_team_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's history of spells with teams.

    One row per sequence of consecutive appearances for one team, in date order. Returning to a former team starts
    a new spell; a period of inactivity does not.
    """
    return spells.player_team_spells(stored_tables(spark, data_dir))


def opponent_adjusted_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's strike rate, adjusted for the quality of the bowlers faced.

    Runs per ball are fitted as the overall mean plus batter and bowler effects, over 10 alternating iterations.
    A prior of 60 average balls per player shrinks small samples towards the mean.
    """
    return adjusted.opponent_adjusted_batting(stored_tables(spark, data_dir))


def strike_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 95% bootstrap confidence interval for the strike rate of each batter with at least 10 innings.

    Whole innings are resampled because balls within an innings are not independent. Where two intervals overlap
    widely, the difference between the batters may be due to chance. Results are deterministic.
    """
    return intervals.strike_rate_intervals(
        batting.batter_innings(stored_tables(spark, data_dir))
    )


def batter_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster batters into four scoring styles by how often they play dot balls, run and hit boundaries.

    One row per batter with at least 60 recorded balls. The styles are k-means clusters of the three shares,
    numbered by ascending dot-ball share. Results are deterministic.
    """
    return styles.cluster_styles(styles.shot_shares(stored_tables(spark, data_dir)))


def approx_distinct_players(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write mergeable `player_sketches`, and use them to estimate distinct counts of batters, bowlers and match-ups.

    One row per gender and `period`, which is a year or 'all'. `balls` is exact, and the other counts have a
    standard error below 1%.
    """
    tables = stored_tables(spark, data_dir)
    folder = get_output_folder(spark, output, "sketches")
    with scale_tasks_for(tables.deliveries):
        folder.publish({"player_sketches": census.player_sketches(tables)})
    return census.estimate_distinct_players(folder.read("player_sketches"))


def approx_busiest_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batter names with a disproportionate share of all balls, such as placeholders and merged namesakes.

    A name is included if it accounts for at least 0.1% of `total_balls`.
    """
    return census.find_frequent_batters(stored_tables(spark, data_dir))
