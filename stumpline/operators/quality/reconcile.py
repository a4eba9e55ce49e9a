"""Reconciliation checks for inconsistencies within and across tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.functions.names import normalize_name
from stumpline.functions.scoring import (
    BALLS_PER_OVER,
    WICKETS_PER_INNINGS,
    long_or_zero,
)
from stumpline.model import MatchTables
from stumpline.operators.context import (
    select_deliveries,
    select_innings,
    select_overs,
    with_match_columns,
)
from stumpline.operators.frames import filter_not_null, union_by_name
from stumpline.operators.totals import with_events, with_totals
from stumpline.scale.skew import splittable_join


def reconcile_extras(tables: MatchTables) -> DataFrame:
    """Return the deliveries whose `runs_extras` differs from the sum of their extras rows."""
    balls = with_events(
        tables,
        select_deliveries(tables).select("delivery_id", "runs_extras"),
        ["extras_rows", "itemised"],
    )
    return balls.withColumn(
        "difference", long_or_zero("runs_extras") - F.col("itemised")
    ).filter("difference <> 0")


def reconcile_margins(tables: MatchTables) -> DataFrame:
    """Compare recorded margins with those derived from deliveries, for two-innings matches with a null `method`."""
    innings = with_totals(
        tables, select_innings(tables), "inning_id", ["runs", "wickets"]
    )
    derived_margins = innings.groupBy("matches_id").agg(
        F.count("*").alias("innings"),
        (F.min_by("runs", "inning_id") - F.max_by("runs", "inning_id")).alias("lead"),
        (WICKETS_PER_INNINGS - F.max_by("wickets", "inning_id")).alias("in_hand"),
    )
    unpivot_expr = "stack(2, 'runs', by_runs, lead, 'wickets', by_wickets, in_hand) AS (margin_type, recorded, derived)"
    return (
        tables.outcomes.filter("method IS NULL")
        .join(derived_margins.filter("innings = 2"), "matches_id")
        .selectExpr("matches_id", unpivot_expr)
        .filter("recorded IS NOT NULL")
        .selectExpr("*", "recorded = derived AS agrees")
    )


def find_miscounted_overs(tables: MatchTables) -> DataFrame:
    """Find overs with more legal balls than the match allows, or with fewer unless they end the innings.

    These indicate missing or duplicate deliveries, or wides and no-balls that were not itemised.
    """
    over_totals = with_totals(
        tables, select_overs(tables), "over_id", ["balls", "illegal_balls"]
    )
    mismatched = (
        with_match_columns(tables, over_totals, "balls_per_over")
        .withColumn("legal_balls", F.col("balls") - F.col("illegal_balls"))
        .withColumn(
            "expected_balls", F.coalesce("balls_per_over", F.lit(BALLS_PER_OVER))
        )
        .filter("legal_balls <> expected_balls")
    )
    last_overs = (
        select_overs(tables)
        .groupBy("inning_id")
        .agg(F.max("over_id").alias("last_over"))
    )
    return (
        splittable_join(mismatched, last_overs, ["inning_id"])
        .filter("legal_balls > expected_balls OR over_id <> last_over")
        .select(
            "over_id",
            "inning_id",
            "matches_id",
            "over_number",
            "legal_balls",
            "expected_balls",
        )
    )


def name_variants(tables: MatchTables) -> DataFrame:
    """Find spellings of a team or player name that differ only in case, surrounding spaces or Unicode form.

    Rows are aggregated first, so normalization cost scales with distinct spellings rather than row count.
    """
    names = union_by_name(
        filter_not_null(tables[table], "name").selectExpr(
            f"'{entity}' AS entity", "name"
        )
        for entity, table in (("team", "teams"), ("player", "players"))
    )
    name_counts = names.groupBy("entity", "name").agg(F.count("*").alias("row_count"))
    spellings = name_counts.withColumn("folded", normalize_name("name"))
    variants = (
        spellings.groupBy("entity", "folded")
        .agg(
            F.expr("min_by(name, struct(-row_count, name)) AS preferred"),
            F.count("*").alias("spellings"),
        )
        .filter("spellings > 1")
    )
    return splittable_join(spellings, variants, ["entity", "folded"]).drop(
        "folded", "spellings"
    )
