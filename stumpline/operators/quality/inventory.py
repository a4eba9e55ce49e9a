"""Row counts and summaries computed directly from loaded tables, used to validate a load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.functions.scoring import sum_columns
from stumpline.model import TABLE_NAMES, MatchTables, match_key
from stumpline.operators.context import select_matches_with_year
from stumpline.operators.frames import union_by_name


def count_rows_per_year(tables: MatchTables) -> DataFrame:
    """Return the `row_count` and number of distinct matches per `table_name` and `year`."""
    all_rows = union_by_name(
        tables[table].selectExpr(
            f"'{table}' AS table_name", "year", f"{match_key(table)} AS matches_id"
        )
        for table in TABLE_NAMES
    )
    per_match = all_rows.groupBy("table_name", "year", "matches_id").count()
    return per_match.groupBy("table_name", "year").agg(
        F.sum("count").alias("row_count"), F.count("*").alias("match_count")
    )


def count_rows_per_match(tables: MatchTables) -> DataFrame:
    """Count the rows per `doc_id` in each of the nine tables."""
    counts = {table: {f"n_{table}": "1"} for table in TABLE_NAMES}
    return _with_match_sums(tables, counts).select(
        "doc_id", *(f"n_{table}" for table in TABLE_NAMES)
    )


def match_summaries(tables: MatchTables) -> DataFrame:
    """Summarize each `doc_id`: its current update, date, winner, and total innings, deliveries, wickets and runs."""
    measures = {
        "innings": {"n_innings": "1"},
        "deliveries": {"n_deliveries": "1", "runs": "total_runs"},
        "wickets": {"n_wickets": "1"},
    }
    winners = tables.teams.selectExpr("matches_id", "id AS winner_id", "name AS winner")
    return (
        _with_match_sums(tables, measures)
        .join(winners, ["matches_id", "winner_id"], "left")
        .select(
            "doc_id",
            "update_id",
            "match_date",
            "winner",
            "n_innings",
            "n_deliveries",
            "n_wickets",
            "runs",
        )
    )


def match_finishes(tables: MatchTables) -> DataFrame:
    """Return totals, last over and last batter per `doc_id`, for tables that hold only the end of each match."""
    measures = {
        "overs": {"n_overs": "1"},
        "deliveries": {"n_deliveries": "1", "runs_batter": "runs_batter"},
        "wickets": {"n_wickets": "1"},
        "extras": {"n_extras": "1"},
    }
    last_overs = tables.overs.groupBy("matches_id").agg(
        F.max_by("over_number", "id").alias("over_number")
    )
    last_balls = tables.deliveries.groupBy("matches_id").agg(
        F.max_by("batter", "id").alias("last_batter")
    )
    finishes = _with_match_sums(tables, measures).join(last_overs, "matches_id", "left")
    return finishes.join(last_balls, "matches_id", "left").select(
        "doc_id",
        "n_overs",
        "over_number",
        "n_deliveries",
        "runs_batter",
        "last_batter",
        "n_wickets",
        "n_extras",
    )


def count_removed_rows(before: MatchTables, after: MatchTables) -> DataFrame:
    """Return row counts per `table_name` before and after a repair, as `rows_before` and `rows_after`."""
    return union_by_name(
        union_by_name(
            [
                before[table].selectExpr("1 AS earlier"),
                after[table].selectExpr("1 AS later"),
            ]
        ).selectExpr(
            f"'{table}' AS table_name",
            "count(earlier) AS rows_before",
            "count(later) AS rows_after",
        )
        for table in TABLE_NAMES
    )


def _with_match_sums(
    tables: MatchTables, measures: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Return the matches with per-match sums. `measures` maps table -> output column -> SQL expression to sum."""
    measure_rows = union_by_name(
        tables[table].selectExpr(
            f"{match_key(table)} AS matches_id",
            *(f"{expr} AS {name}" for name, expr in exprs.items()),
        )
        for table, exprs in measures.items()
    )
    measure_columns = measure_rows.columns[1:]
    totals = measure_rows.groupBy("matches_id").agg(*sum_columns(*measure_columns))
    return (
        select_matches_with_year(tables)
        .join(totals, "matches_id", "left")
        .fillna(0, measure_columns)
    )


def detail_summaries(tables: MatchTables) -> DataFrame:
    """Count `meta`, `officials` and `registry` rows by value, with batting totals for each registered person."""
    meta, officials, registry = tables.details().values()
    version_columns = ["data_version", "created", "revision"]
    row_count = F.count("*").alias("row_count")
    batting = tables.deliveries.groupBy(F.col("batter_id").alias("player_id")).agg(
        F.count("*").alias("balls"), F.sum("runs_batter").alias("runs")
    )
    people = (
        registry.join(tables.players.selectExpr("id AS player_id", "name"), "player_id")
        .join(batting, "player_id", "left")
        .groupBy("person_id", "name")
        .agg(
            row_count,
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("balls", "runs")
            ),
        )
    )
    summaries = (
        meta.groupBy(version_columns).agg(row_count),
        officials.groupBy("name").agg(row_count),
        people,
    )
    combined = union_by_name(
        df.withColumn("table_name", F.lit(name))
        for name, df in zip(tables.details(), summaries)
    )
    return combined.select(
        "table_name",
        *version_columns,
        "name",
        "person_id",
        "row_count",
        "balls",
        "runs",
    )
