"""Aggregate deliveries with their wickets and extras, avoiding join fan-out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stumpline.functions.scoring import BOWLER_WICKET_KINDS, ILLEGAL_BALL_TYPES
from stumpline.model import MatchTables
from stumpline.operators.context import with_inning_id
from stumpline.operators.frames import union_by_name
from stumpline.scale.sizing import is_small

NAMED_EXTRAS = ("wides", "noballs", "byes", "legbyes")

# SQL expressions for a delivery row's contribution to each measure.
BALL_MEASURES = {
    "balls": "1",
    "runs": "coalesce(runs_batter, 0L) + coalesce(runs_extras, 0L)",
    "batter_runs": "runs_batter",
    "positive_batter_runs": "greatest(runs_batter, 0)",
    "extra_runs": "runs_extras",
    "fours": "int(runs_batter = 4)",
    "sixes": "int(runs_batter = 6)",
}
# SQL aggregates over one delivery's extras or wicket rows, keyed by table and measure.
EVENT_MEASURES = {
    "extras": {
        "wide_balls": "max(int(extra_type = 'wides'))",
        "illegal_balls": f"max(int(extra_type IN {ILLEGAL_BALL_TYPES}))",
        "bowler_extras": f"sum(count) FILTER (WHERE extra_type IN {ILLEGAL_BALL_TYPES})",
        **{
            name: f"sum(count) FILTER (WHERE extra_type = '{name}')"
            for name in NAMED_EXTRAS
        },
        "other_extras": f"sum(count) FILTER (WHERE extra_type NOT IN {NAMED_EXTRAS})",
        "itemised": "sum(count)",
        "extras_rows": "count(*)",
    },
    "wickets": {
        "wickets": "count(*)",
        "bowler_wickets": f"count_if(kind IN {BOWLER_WICKET_KINDS})",
    },
}


def ball_totals(
    tables: MatchTables, group_keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum `measures` grouped by delivery columns or `inning_id`. Null sums become 0.

    Wickets and extras are sparse, so they are joined to their delivery's keys separately and then unioned in. This
    lets deliveries be aggregated map-side, in order of play, before any shuffle. If only wicket and extras measures
    are requested, the second deliveries scan is skipped and groups with no such events are omitted.
    """
    keys = [
        get_innings_join_key(tables) if key == "inning_id" else key
        for key in group_keys
    ]
    measure_exprs = [
        f"{BALL_MEASURES[name]} AS {name}" for name in measures if name in BALL_MEASURES
    ]
    measure_dfs = (
        [tables.deliveries.selectExpr(*keys, *measure_exprs)] if measure_exprs else []
    )
    if event_dfs := aggregate_events_per_ball(tables, measures):
        events_with_keys = tables.deliveries.selectExpr(
            "id AS delivery_id", *keys
        ).join(union_by_name(event_dfs), "delivery_id")
        measure_dfs.append(events_with_keys.drop("delivery_id"))
    return roll_up(
        tables,
        union_by_name(measure_dfs),
        group_keys,
        [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures],
    )


def get_innings_join_key(tables: MatchTables) -> str:
    """Return the most direct join key from deliveries to innings: `inning_id` if present, otherwise `over_id`."""
    return "inning_id" if "inning_id" in tables.deliveries.columns else "over_id"


def roll_up(
    tables: MatchTables,
    df: DataFrame,
    group_keys: Sequence[str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Aggregate delivery-level rows, pre-aggregating by over if a shuffle join to the overs table is needed.

    `agg_exprs` must be safe to reapply to their own output, such as sum and min.
    """
    if "inning_id" in group_keys and "inning_id" not in df.columns:
        if not is_small(tables.overs):
            df = df.groupBy(
                *("over_id" if key == "inning_id" else key for key in group_keys)
            ).agg(*agg_exprs)
        df = with_inning_id(tables, df)
    return df.groupBy(*group_keys).agg(*agg_exprs)


def with_totals(
    tables: MatchTables, df: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Add totals to each innings or over row, defaulting to 0 if it has no deliveries."""
    return df.join(ball_totals(tables, [key], measures), key, "left").fillna(
        0, list(measures)
    )


def with_events(
    tables: MatchTables, deliveries: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Join wicket and extras `measures` on `delivery_id`, defaulting to 0 for deliveries with no events."""
    for events in aggregate_events_per_ball(tables, measures):
        deliveries = deliveries.join(events, "delivery_id", "left")
    return deliveries.fillna(0, list(measures))


def aggregate_events_per_ball(
    tables: MatchTables, measures: Sequence[str]
) -> list[DataFrame]:
    """Aggregate extras and wickets by `delivery_id`, returning one DataFrame per table that `measures` requires."""
    return [
        tables[table].groupBy("delivery_id").agg(*agg_exprs)
        for table, table_measures in EVENT_MEASURES.items()
        if (
            agg_exprs := [
                F.expr(f"{table_measures[name]} AS {name}")
                for name in measures
                if name in table_measures
            ]
        )
    ]
