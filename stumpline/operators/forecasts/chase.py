"""Predict the chasing team's win probability after each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stumpline.functions.scoring import BALLS_PER_OVER, WICKETS_PER_INNINGS
from stumpline.model import MatchTables
from stumpline.operators.context import select_innings, with_match_columns
from stumpline.operators.forecasts import linear
from stumpline.operators.frames import filter_not_null
from stumpline.operators.lookups import with_name
from stumpline.operators.play.innings import build_chase_states, chases
from stumpline.scale.scratch import stash

WICKETS_IN_HAND = f"greatest({WICKETS_PER_INNINGS} - wickets_down, 0)"
ALLOTTED_BALLS = f"({BALLS_PER_OVER} * bigint(overs))"
# Expected remaining runs scale with the balls left, and their standard deviation with its square root, so the odds
# depend on (expected runs - runs needed) / SQRT_BALLS_LEFT. The first features let the model learn the expected
# runs per ball.
SQRT_BALLS_LEFT = "sqrt(balls_left + 1)"
FEATURES = (
    f"runs_needed / {SQRT_BALLS_LEFT}",
    SQRT_BALLS_LEFT,
    f"{SQRT_BALLS_LEFT} * ln(overs)",
    f"{SQRT_BALLS_LEFT} * ln({WICKETS_IN_HAND} + 1)",
    f"{SQRT_BALLS_LEFT} * target / {ALLOTTED_BALLS}",
    f"{SQRT_BALLS_LEFT} * (score - target * legal_balls / {ALLOTTED_BALLS}) / (legal_balls + 60)",
    "ln(runs_needed + 1)",
    "ln(balls_left + 1)",
    f"ln({WICKETS_IN_HAND} + 1)",
    "int(runs_needed = 0)",
)
# Keys that bin similar states for training. Log-scale bins separate the last few balls and runs of a close finish.
STATE_GROUP_KEYS = (
    "overs",
    WICKETS_IN_HAND,
    "floor(6 * ln(balls_left + 1))",
    "floor(12 * ln(runs_needed + 1))",
    f"floor(3 * target / {ALLOTTED_BALLS})",
)


def examples(tables: MatchTables) -> DataFrame:
    """Return the state after each delivery of every chase with a date and a winner, with `year` and the `chaser_won` label."""
    chase_innings = filter_not_null(chases(tables), "year").join(
        select_innings(tables).drop("matches_id"), "inning_id"
    )
    chase_innings = with_name(
        tables, chase_innings, "innings.team_id", "chaser", "inner"
    )
    chase_innings = with_name(
        tables,
        with_match_columns(tables, chase_innings, "winner_id"),
        "matches.winner_id",
        "winner",
        "inner",
    )
    labelled_chases = chase_innings.selectExpr(
        "inning_id",
        "matches_id",
        "overs",
        "year",
        "target",
        "chaser = winner AS chaser_won",
    )
    return build_chase_states(tables, stash(labelled_chases))


def fit(training_data: DataFrame) -> linear.LinearModel:
    return linear.fit_logistic(
        training_data, FEATURES, "chaser_won", penalty=1e-4, cell=STATE_GROUP_KEYS
    )


def predict(model: linear.LinearModel, states: DataFrame) -> DataFrame:
    win_probability = linear.predict_probability(model, FEATURES)
    return states.select(
        "delivery_id",
        "matches_id",
        "chaser_won",
        win_probability.alias("win_probability"),
    )
