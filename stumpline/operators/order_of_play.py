"""Order innings, overs and balls by id, which is their order of play.

Real matches and innings are small, but the tables do not enforce this: a faulty export can assign a large share of
all rows to one id. Groups are split only when sampling detects such skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stumpline.model import MatchTables
from stumpline.operators.context import select_innings, with_inning_id
from stumpline.operators.frames import top_n_per_group
from stumpline.scale.ordered import OrderedGroups
from stumpline.scale.skew import find_hot_keys


def get_first_n_innings(tables: MatchTables, n: int) -> DataFrame:
    """Return the first `n` innings of each match, numbered by `rank`."""
    return top_n_per_group(select_innings(tables), ["matches_id"], ["inning_id"], n)


def innings_in_order(tables: MatchTables) -> OrderedGroups:
    """Group innings by match, ordered by id."""
    is_skewed = bool(find_hot_keys(tables.innings, "matches_id"))
    return OrderedGroups.of(
        select_innings(tables), ["matches_id"], ["inning_id"], is_skewed
    )


def overs_in_order(tables: MatchTables, overs: DataFrame) -> OrderedGroups:
    """Group `overs` by innings, ordered by id. Over numbers are ignored because they may be null or duplicated."""
    return OrderedGroups.of(
        overs,
        ["inning_id"],
        ["over_id"],
        bool(find_hot_keys(tables.overs, "inning_id")),
    )


def balls_in_order(tables: MatchTables, balls: DataFrame) -> OrderedGroups:
    """Group `balls` by innings, ordered by delivery id."""
    return OrderedGroups.of(
        balls, ["inning_id"], ["delivery_id"], has_oversized_innings(tables)
    )


def has_oversized_innings(tables: MatchTables) -> bool:
    """Return whether any innings has too many balls for one task."""
    return bool(
        find_hot_keys(
            tables.deliveries,
            "inning_id",
            lambda sample: with_inning_id(tables, sample),
        )
    )
