"""Team ratings that weight each result by opponent strength.

Both models use iterative message passing. In each step, every team sends its rating to its opponents and itself, then
aggregates the messages it receives. A step costs one shuffle, with one row per opponent regardless of game count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stumpline.operators.frames import filter_not_null
from stumpline.operators.teams.games import explode_sides
from stumpline.scale.scratch import stash

CHECKPOINT_INTERVAL = 6

ELO_INITIAL_RATING = 1500.0
ELO_SCALE = 400
ELO_K_FACTOR = 32


class RatingModel(NamedTuple):
    start: float
    steps_per_period: int
    # (team rating, opponent rating, head-to-head games, head-to-head wins) -> that opponent's contribution
    contribution: Callable[[Column, Column, Column, Column], Column]
    # (team rating, summed contributions, total games, total wins) -> new rating
    update: Callable[[Column, Column, Column, Column], Column]


def elo_ratings(games: DataFrame) -> DataFrame:
    """Compute each team's Elo `rating` after every `month` in which it played a decided game.

    All games in a month use the start-of-month ratings. The update uses their mean residual (actual minus expected).
    """
    model = RatingModel(
        start=ELO_INITIAL_RATING,
        steps_per_period=1,
        contribution=lambda rating, opponent_rating, games, wins: wins
        - games / (1 + 10 ** ((opponent_rating - rating) / ELO_SCALE)),
        update=lambda rating, residual_sum, games, wins: rating
        + ELO_K_FACTOR * residual_sum / games,
    )
    ratings = _compute_ratings(
        games.withColumn("period", F.unix_date(F.trunc("match_date", "month"))),
        ["gender"],
        model,
    )
    return ratings.select(
        "name",
        "gender",
        F.date_from_unix_date("period").alias("month"),
        "games",
        "rating",
    )


def team_strengths(games: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each team's Bradley-Terry `strength` per year.

    As a prior, every team gets one win and one loss against a dummy opponent of strength 1. This keeps the strength
    finite for unbeaten teams and above zero for winless teams.
    """
    model = RatingModel(
        start=1.0,
        steps_per_period=iterations,
        contribution=lambda rating, opponent_rating, games, wins: games
        / (rating + opponent_rating),
        update=lambda rating, weighted_games, games, wins: (wins + 1)
        / (2 / (rating + 1) + weighted_games),
    )
    ratings = _compute_ratings(
        games.withColumn("period", F.lit(0)), ["year", "gender"], model
    )
    return ratings.select(
        "name", "year", "gender", "games", "wins", F.col("rating").alias("strength")
    )


def _compute_ratings(
    games: DataFrame, group_keys: Sequence[str], model: RatingModel
) -> DataFrame:
    """Compute `games`, `wins` and `rating` per team and `period`, independently for each `group_keys` group.

    Results accumulate in a per-team `history` array, bounded by the number of periods, so no step is read twice.
    """
    team_keys = [*group_keys, "name"]
    pairings = stash(
        _build_pairings(games, group_keys).hint("rebalance", "period"), "period"
    )
    empty_history = F.array().cast(
        "array<struct<period int, games long, wins long, rating double>>"
    )
    ratings = (
        pairings.select(team_keys)
        .distinct()
        .withColumns({"rating": F.lit(model.start), "history": empty_history})
    )
    periods = sorted(
        period for (period,) in pairings.select("period").distinct().collect()
    )
    steps = [
        (period, step)
        for period in periods
        for step in range(1, model.steps_per_period + 1)
    ]
    update_ratings = _make_update_step(group_keys, model)
    for step_count, (period, step) in enumerate(steps, start=1):
        ratings = update_ratings(
            ratings,
            pairings.filter(f"period = {period}"),
            step == model.steps_per_period,
        )
        if step_count % CHECKPOINT_INTERVAL == 0:
            ratings = stash(ratings)
    return ratings.select(*team_keys, F.inline("history"))


def _build_pairings(games: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Build the sender (`name`) to `receiver` edges per period, with the receiver's games and wins against the sender.

    Every team that plays in a period also gets a self-edge with zero games.
    """
    team_games = explode_sides(
        filter_not_null(games, "winner", "match_date")
    ).withColumnRenamed("name", "receiver")
    sender_expr = "explode(array(team_a, team_b)) AS name"
    return (
        team_games.selectExpr(*group_keys, "period", "receiver", "won", sender_expr)
        .groupBy(*group_keys, "period", "name", "receiver")
        .agg(
            F.expr("count_if(name <> receiver) AS games"),
            F.expr("count_if(name <> receiver AND won) AS wins"),
        )
    )


def _make_update_step(
    group_keys: Sequence[str], model: RatingModel
) -> Callable[[DataFrame, DataFrame, bool], DataFrame]:
    """Return a function that updates the ratings from the given pairings and optionally appends them to `history`."""
    team_keys = [*group_keys, "name"]
    is_self_edge = F.col("games") == 0
    own_rating = F.max(F.when(is_self_edge, F.col("rating"))).over(
        Window.partitionBy(team_keys)
    )
    contribution = F.when(
        ~is_self_edge,
        model.contribution(*map(F.col, ("own", "rating", "games", "wins"))),
    )
    games = F.sum("games").alias("games")
    wins = F.sum("wins").alias("wins")
    rating = F.coalesce(
        model.update(F.max("own"), F.sum(contribution), games, wins), F.max("own")
    ).alias("rating")
    history = F.any_value("history", True).alias("history")
    history_entry = F.struct(F.max("period").alias("period"), games, wins, rating)
    updated_history = (
        F.when(games > 0, F.array_append(history, history_entry))
        .otherwise(history)
        .alias("history")
    )

    def update_ratings(
        ratings: DataFrame, pairings: DataFrame, append_history: bool
    ) -> DataFrame:
        messages = ratings.join(pairings, team_keys, "left").selectExpr(
            *group_keys,
            "coalesce(receiver, name) AS name",
            "coalesce(games, 0) AS games",
            "if(games > 0, NULL, history) AS history",
            "period",
            "wins",
            "rating",
        )
        return (
            messages.withColumn("own", own_rating)
            .groupBy(team_keys)
            .agg(rating, updated_history if append_history else history)
        )

    return update_ratings
