"""Predict the winner of a game from both teams' results before the match date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.model import MatchTables
from stumpline.operators.forecasts import linear
from stumpline.operators.frames import filter_not_null
from stumpline.operators.teams.games import build_games, with_prior_form
from stumpline.scale.scratch import stash

# Pseudo-count added to each team's wins and losses, which shrinks small samples towards even odds.
PRIOR_RESULTS = 4
FEATURES = ("record_gap",)


def examples(tables: MatchTables, lookback_days: int = 5 * 365) -> DataFrame:
    """Return one row per dated game with a winner, including its `year`, `a_won` and `record_gap`.

    `record_gap` is the difference between the teams' smoothed win log-odds over the previous `lookback_days`.
    """
    decided_games = stash(filter_not_null(build_games(tables), "winner", "match_date"))
    log_odds = f"ln((prior_wins + {PRIOR_RESULTS}) / (prior_games - prior_wins + {PRIOR_RESULTS}))"
    return (
        with_prior_form(decided_games, lookback_days)
        .groupBy(
            "matches_id", "year", "team_a", "team_b", F.expr("winner = team_a AS a_won")
        )
        .agg(F.expr(f"sum(if(name = team_a, 1, -1) * {log_odds}) AS record_gap"))
    )


def fit(training_df: DataFrame) -> linear.LinearModel:
    return linear.fit_logistic(
        training_df, FEATURES, "a_won", penalty=1e-2, cell=["floor(100 * record_gap)"]
    )


def predict(model: linear.LinearModel, games: DataFrame) -> DataFrame:
    probability = linear.predict_probability(model, FEATURES)
    return games.select(
        "matches_id",
        "team_a",
        "team_b",
        "a_won",
        probability.alias("a_win_probability"),
    )
