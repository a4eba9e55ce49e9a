"""Queries that fit models to the stored matches. Forecasts train on pre-2020 data and save their model to `output`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stumpline.operators.forecasts import chase, innings_total, match_winner, rain_table
from stumpline.plans.training import Forecast, train_and_score
from stumpline.queries.inputs import stored_tables
from stumpline.scale.scratch import new_scratch_path


def _run_forecast(
    forecast: Forecast, spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    return train_and_score(
        forecast,
        stored_tables(spark, data_dir),
        output or new_scratch_path(spark, "model"),
    )


def chase_win_probability(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the chasing team's win probability after each ball of the holdout matches.

    Uses logistic regression on runs needed, balls left, wickets in hand and scoring rate so far. `chaser_won` is
    the actual outcome, for evaluation.
    """
    return _run_forecast(chase, spark, data_dir, output)


def innings_total_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the first-innings total after each over of the holdout matches.

    Uses linear regression to predict remaining runs from overs left, wickets in hand and scoring rate so far. The
    projection is never below the current `score`, and `final_total` is the actual total.
    """
    return _run_forecast(innings_total, spark, data_dir, output)


def match_winner_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each team's pre-match win probability for the holdout matches.

    Uses logistic regression on the difference between the teams' records before the match date. `team_a` is the
    name that sorts first, and `a_won` is the actual outcome.
    """
    return _run_forecast(match_winner, spark, data_dir, output)


def rain_resource_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the remaining runs in twenty-over matches for each combination of overs left and wickets lost.

    All 200 cells are fitted on first innings. `expected_runs` is as close as possible to the observed means under
    a monotonicity constraint: it never increases with fewer overs or fewer wickets in hand.
    """
    return rain_table.build_resource_table(stored_tables(spark, data_dir), overs=20)
