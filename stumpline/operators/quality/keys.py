"""Audits of primary keys, natural keys, foreign keys and nulls. Counts are reported even for empty tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.model import FOREIGN_KEYS, PARENT_FOREIGN_KEYS, MatchTables
from stumpline.operators.frames import union_by_name
from stumpline.scale.sizing import is_small, estimate_num_tasks
from stumpline.scale.skew import repartition_and_join

# The key that should be unique in each table. Distinct innings or deliveries can have equal values, so they use their id.
NATURAL_KEYS = {
    "matches": [
        "match_date",
        "venue",
        "gender",
        "match_type",
        "event_name",
        "match_number",
    ],
    "teams": ["matches_id", "name"],
    "outcomes": ["matches_id"],
    "players": ["team_id", "name"],
    "innings": ["id"],
    "overs": ["inning_id", "over_number"],
    "deliveries": ["id"],
    "wickets": ["delivery_id", "player_out_id", "kind"],
    "extras": ["delivery_id", "extra_type"],
}

# Most deliveries have no rows in these tables. Every other child table should have at least one row per parent.
OPTIONAL_CHILDREN = ("wickets", "extras")


def audit_primary_keys(tables: MatchTables) -> DataFrame:
    """Count null or duplicate ids and duplicate natural keys per table."""
    id_metrics = ["sum(rows) AS row_count", "sum(rows) - count(id) AS bad_ids"]
    key_metrics = [
        "count_if(rows > 1) AS repeated_keys",
        "sum(rows - 1) AS surplus_rows",
    ]

    def audit_key(table: str, key: list[str], metrics: list[str]) -> DataFrame:
        per_key = tables[table].groupBy(key).agg(F.count("*").alias("rows"))
        return per_key.selectExpr(f"'{table}' AS table_name", *metrics)

    audits = []
    for table, key in NATURAL_KEYS.items():
        if key == ["id"]:
            audits.append(audit_key(table, key, id_metrics + key_metrics))
        else:
            audits += [
                audit_key(table, ["id"], id_metrics),
                audit_key(table, key, key_metrics),
            ]
    results = union_by_name(audits)
    return results.groupBy("table_name").agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in results.columns[1:])
    )


def audit_foreign_keys(tables: MatchTables) -> DataFrame:
    """Count nulls, orphaned rows and distinct missing parent ids per foreign key."""
    return union_by_name(
        _audit_foreign_keys_to(tables, parent)
        for parent in dict.fromkeys(fk.parent for fk in FOREIGN_KEYS)
    )


def _audit_foreign_keys_to(tables: MatchTables, parent: str) -> DataFrame:
    """Count references per id, reducing each hot key to one row, then anti-join against the ids of `parent`.

    Parent ids are unique, so aggregating them would only waste memory. They are joined directly, with bounded task sizes.
    """
    foreign_keys = [fk for fk in FOREIGN_KEYS if fk.parent == parent]
    references = []
    for table in dict.fromkeys(fk.table for fk in foreign_keys):
        stack_args = [
            f"{fk.column}, {i}"
            for i, fk in enumerate(foreign_keys)
            if fk.table == table
        ]
        references.append(
            tables[table].selectExpr(
                f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (id, link)"
            )
        )
    count_exprs = (
        F.expr(f"count_if(link = {i}) AS uses_{i}") for i in range(len(foreign_keys))
    )
    per_id = union_by_name(references).groupBy("id").agg(*count_exprs)
    parent_ids = tables[parent].select("id")
    unmatched = repartition_and_join(
        per_id,
        parent_ids,
        ["id"],
        "left_anti",
        None if is_small(parent_ids) else estimate_num_tasks(parent_ids),
    )
    metric_structs = ", ".join(
        f"""struct(
            '{fk.table}' AS table_name, '{fk.column}' AS column_name, '{parent}' AS parent_table,
            coalesce(sum(uses_{i}) FILTER (WHERE id IS NULL), 0) AS null_links,
            coalesce(sum(uses_{i}) FILTER (WHERE id IS NOT NULL), 0) AS orphans,
            count_if(id IS NOT NULL AND uses_{i} > 0) AS missing_parents)"""
        for i, fk in enumerate(foreign_keys)
    )
    return unmatched.selectExpr(f"array({metric_structs}) AS links").selectExpr(
        "inline(links)"
    )


def find_childless_rows(tables: MatchTables) -> DataFrame:
    """Return the `table_name` and `id` of each parent with no rows in a required child table, named in `lacks`."""
    return union_by_name(
        tables[parent]
        .join(tables[table].selectExpr(f"{column} AS id").distinct(), "id", "left_anti")
        .selectExpr(f"'{parent}' AS table_name", "id", f"'{table}' AS lacks")
        for table, column, parent in PARENT_FOREIGN_KEYS
        if table not in OPTIONAL_CHILDREN
    )


def profile_null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `data_type`, table `row_count` and `null_count` for each column of the given tables."""

    def profile_table(table: str, df: DataFrame) -> DataFrame:
        metric_structs = ", ".join(
            f"struct('{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count, "
            f"count(*) - count(`{name}`) AS null_count)"
            for name, data_type in df.dtypes
        )
        column_stats = df.selectExpr(f"array({metric_structs}) AS columns")
        return column_stats.selectExpr(f"'{table}' AS table_name", "inline(columns)")

    return union_by_name(profile_table(table, df) for table, df in tables.items())
