"""Predict the final total of a first innings from its state after each over."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.functions.scoring import WICKETS_PER_INNINGS
from stumpline.model import MatchTables
from stumpline.operators.forecasts import linear
from stumpline.operators.frames import filter_not_null
from stumpline.operators.play.innings import first_innings_overs

WICKETS_IN_HAND = f"greatest({WICKETS_PER_INNINGS} - total_wickets, 0)"
OVERS_LEFT = f"if({WICKETS_IN_HAND} = 0, 0, greatest(overs - overs_bowled, 0))"
# Approximate overs per wicket. Caps the remaining overs, since a team with few wickets in hand is bowled out early.
OVERS_PER_WICKET = 4
USABLE_OVERS = f"least({OVERS_LEFT}, {OVERS_PER_WICKET} * {WICKETS_IN_HAND})"
# Smoothing prior: the observed run rate gains weight as more overs are bowled.
PRIOR_OVERS = 10
SMOOTHED_RUN_RATE = f"total_runs / (overs_bowled + {PRIOR_OVERS})"
PRIOR_WEIGHT = f"{PRIOR_OVERS} / (overs_bowled + {PRIOR_OVERS})"
FEATURES = tuple(
    f"{overs} * {per_over}"
    for overs in (OVERS_LEFT, USABLE_OVERS)
    for per_over in (
        "1",
        "ln(overs)",
        f"ln({WICKETS_IN_HAND} + 1)",
        SMOOTHED_RUN_RATE,
        PRIOR_WEIGHT,
    )
)


def examples(tables: MatchTables) -> DataFrame:
    """Return the state after each over of every dated limited-overs first innings, with `year` and `final_total`."""
    return filter_not_null(first_innings_overs(tables), "year")


def fit(training_df: DataFrame) -> linear.LinearModel:
    """Fit a ridge regression that predicts the remaining runs."""
    return linear.fit_linear(
        training_df, FEATURES, "final_total - total_runs", penalty=1e-3
    )


def predict(model: linear.LinearModel, overs: DataFrame) -> DataFrame:
    projected = F.col("total_runs") + F.greatest(
        linear.linear_score(model, FEATURES), F.lit(0.0)
    )
    return overs.select(
        "over_id",
        "inning_id",
        F.col("total_runs").alias("score"),
        "final_total",
        projected.alias("projected_total"),
    )
