"""Shared repair operations: deleting rows and remapping the foreign keys that reference them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.model import MatchTables, get_referencing_columns
from stumpline.operators.lookups import with_lookup_values
from stumpline.scale.pruning import split_by_candidate_keys
from stumpline.scale.scratch import stash
from stumpline.scale.sizing import is_small


class RepairResult(NamedTuple):
    """The tables updated by a repair, and a report of its findings."""

    tables: dict[str, DataFrame]
    report: DataFrame


def exclude_ids(df: DataFrame, column: str, excluded: DataFrame) -> DataFrame:
    """Drop rows whose `column` matches an `id` in `excluded`. Non-candidate rows are not shuffled."""
    ids = excluded.selectExpr(f"id AS {column}")
    if is_small(ids):
        return df.join(ids, column, "left_anti").select(df.columns)
    candidates, unaffected = split_by_candidate_keys(df, [column], ids)
    return unaffected.unionByName(candidates.join(ids, column, "left_anti"))


def remap_foreign_keys(
    tables: MatchTables, parent: str, id_mapping: DataFrame, edited: MatchTables
) -> dict[str, DataFrame]:
    """Return the `edited` tables that reference `parent`, with each `id` in `id_mapping` replaced by its `new_id`."""
    new_ids = id_mapping.select("id", "new_id")

    def remap_columns(
        source: MatchTables, df: DataFrame, table: str, columns: list[str]
    ) -> DataFrame:
        df = with_lookup_values(
            source, df, table, new_ids, {column: f"new_{column}" for column in columns}
        )
        df = df.withColumns(
            {column: F.coalesce(f"new_{column}", column) for column in columns}
        )
        return df.select(tables[table].columns)

    result = {}
    for table, columns in get_referencing_columns(parent).items():
        if table != "deliveries" or is_small(new_ids):
            result[table] = remap_columns(tables, edited[table], table, columns)
        else:
            candidates, unaffected = split_by_candidate_keys(
                edited[table], columns, new_ids.select("id")
            )
            candidates = stash(candidates)
            result[table] = remap_columns(
                tables.replace(deliveries=candidates), candidates, table, columns
            ).unionByName(unaffected)
    return result
