"""Player achievements in a single innings or match: fastest fifties, hat-tricks and awards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.functions.scoring import long_or_zero
from stumpline.model import MatchTables
from stumpline.operators.context import (
    select_matches_with_year,
    select_deliveries,
    join_via_overs,
    with_match_columns,
)
from stumpline.operators.frames import filter_not_null, top_n_per_group
from stumpline.operators.lookups import with_name
from stumpline.operators.order_of_play import has_oversized_innings
from stumpline.operators.totals import ball_totals, with_events
from stumpline.scale.ordered import OrderedGroups
from stumpline.scale.scratch import stash

PERFORMANCE_KEYS = ["inning_id", "name"]
HAT_TRICK_WICKETS = 3


def rank_fastest_to_milestone(tables: MatchTables, milestone: int = 50) -> DataFrame:
    """Find the ball on which each batter reached `milestone` runs in an innings, ranked by balls faced per format."""
    milestones = (
        _get_candidate_balls(
            tables, "batter_id", "positive_batter_runs", milestone, event="wide_balls"
        )
        .with_running_sums(
            score=long_or_zero("runs_batter"), faced=1 - F.col("wide_balls")
        )
        .rows.filter(F.col("score") >= milestone)
        .groupBy(PERFORMANCE_KEYS)
        .agg(
            F.min("delivery_id").alias("delivery_id"),
            F.min("faced").alias("balls_taken"),
        )
    )
    with_format = filter_not_null(
        with_match_columns(tables, milestones, "match_type"), "match_type"
    )
    entries = with_format.select(
        *PERFORMANCE_KEYS, "match_type", "delivery_id", "balls_taken"
    )
    by_format = OrderedGroups.of(
        entries, ["match_type"], ["balls_taken", "delivery_id"]
    )
    return by_format.with_rank("rank", tied_on=["balls_taken"]).rows


def hat_tricks(tables: MatchTables) -> DataFrame:
    """Find every streak of three or more consecutive wicket-taking deliveries by a bowler within an innings.

    A streak may span the bowler's overs. Run-outs and other dismissals not credited to the bowler do not count.
    """
    return (
        _get_candidate_balls(
            tables,
            "bowler_id",
            "bowler_wickets",
            HAT_TRICK_WICKETS,
            event="bowler_wickets",
        )
        .with_running_sums(misses=F.expr("int(bowler_wickets = 0)"))
        .rows.filter("bowler_wickets > 0")
        .groupBy(*PERFORMANCE_KEYS, "misses")
        .agg(
            F.min("delivery_id").alias("first_delivery_id"),
            F.count("*").alias("balls_in_a_row"),
        )
        .filter(F.col("balls_in_a_row") >= HAT_TRICK_WICKETS)
        .drop("misses")
    )


def award_leaders(tables: MatchTables, top: int = 10) -> DataFrame:
    """Return the `top` players per year and gender by number of player-of-the-match awards."""
    group_keys = ["year", "gender"]
    matches = filter_not_null(select_matches_with_year(tables), *group_keys).select(
        *group_keys, "player_of_match_id"
    )
    winners = filter_not_null(
        with_name(tables, matches, "matches.player_of_match_id", how="inner"), "name"
    )
    awards = winners.groupBy(*group_keys, "name").agg(F.count("*").alias("awards"))
    return top_n_per_group(awards, group_keys, [F.desc("awards"), "name"], top)


def _get_candidate_balls(
    tables: MatchTables, player_key: str, measure: str, threshold: int, event: str
) -> OrderedGroups:
    """Return the balls, with their `event` measure, of players whose `measure` in an innings reaches `threshold`.

    Pre-filtering on totals is cheap and leaves few candidates, so only a small fraction of all balls is sorted.
    """
    needs_split = has_oversized_innings(tables)
    by_id = ball_totals(tables, ["inning_id", player_key], [measure])
    named = filter_not_null(
        with_name(tables, by_id, f"deliveries.{player_key}", how="inner"), "name"
    )
    by_name = (
        OrderedGroups.of(named, PERFORMANCE_KEYS, [player_key], needs_split)
        .with_group_sums(total=F.col(measure))
        .rows
    )
    candidates = stash(
        by_name.filter(F.col("total") >= threshold).select(
            *PERFORMANCE_KEYS, player_key
        )
    )

    balls = join_via_overs(
        tables,
        select_deliveries(tables),
        lambda df: df.join(candidates, "inning_id", "left_semi"),
    )
    candidate_balls = balls.join(candidates, ["inning_id", player_key]).select(
        *PERFORMANCE_KEYS, "delivery_id", "runs_batter"
    )
    return OrderedGroups.of(
        with_events(tables, candidate_balls, [event]),
        PERFORMANCE_KEYS,
        ["delivery_id"],
        needs_split,
    )
