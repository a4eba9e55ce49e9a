"""Deduplicate matches that were loaded more than once under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.functions.scoring import sum_columns
from stumpline.model import PARENT_FOREIGN_KEYS, MatchTables
from stumpline.operators.context import select_matches_with_year, with_match_id
from stumpline.operators.frames import filter_not_null, union_by_name
from stumpline.operators.repairs.edits import (
    RepairResult,
    remap_foreign_keys,
    exclude_ids,
)
from stumpline.operators.totals import ball_totals
from stumpline.scale.pruning import split_by_candidate_keys
from stumpline.scale.scratch import stash
from stumpline.scale.sizing import is_small
from stumpline.scale.skew import splittable_join
from stumpline.scale.workers import run_concurrently

COUNTED_TABLES = ("teams", "players", "innings", "deliveries", "wickets", "extras")
PARENT_TABLES = {fk.parent for fk in PARENT_FOREIGN_KEYS} | {"players"}

# Fixed-size fingerprint of a set of names: exact for up to two names, with 128 bits of hash covering any others.
NAME_SET_FINGERPRINT = "struct(count(*), min(name), max(name), bit_xor(xxhash64(1, name)), bit_xor(xxhash64(2, name)))"


def find_duplicate_matches(tables: MatchTables) -> DataFrame:
    """Map each duplicate `matches_id` to `kept_id`, the lowest id of the same match.

    Duplicates have the same date, venue, gender, format, team names, balls and runs. A match without a date or
    without teams is never considered a duplicate.
    """
    team_names = tables.teams.select("matches_id", "name").distinct()
    innings = with_match_id(
        tables, ball_totals(tables, ["inning_id"], ["balls", "runs"])
    )
    signature = F.struct(
        "match_date", "venue", "gender", "match_type", "names", "balls", "runs"
    )
    signatures = stash(
        filter_not_null(select_matches_with_year(tables), "match_date")
        .join(
            team_names.groupBy("matches_id").agg(
                F.expr(NAME_SET_FINGERPRINT).alias("names")
            ),
            "matches_id",
        )
        .join(
            innings.groupBy("matches_id").agg(*sum_columns("balls", "runs")),
            "matches_id",
            "left",
        )
        .fillna(0, ["balls", "runs"])
        .select("matches_id", signature.alias("signature"))
    )
    originals = signatures.groupBy("signature").agg(
        F.min("matches_id").alias("kept_id"), F.count("*").alias("loads")
    )
    duplicates = splittable_join(
        signatures, originals.filter("loads > 1"), ["signature"]
    ).filter("matches_id <> kept_id")
    return duplicates.select("matches_id", "kept_id")


def drop_duplicate_matches(tables: MatchTables) -> RepairResult:
    """Remove duplicate matches and cascade the delete to their child rows.

    Foreign keys from other matches to removed rows are remapped to a remaining row of the same name, preferably in
    the kept match, or left unchanged if there is none. The report counts the rows removed with each duplicate.
    """
    removed = _get_duplicate_match_rows(tables, stash(find_duplicate_matches(tables)))
    remaining = MatchTables.of(
        matches=exclude_ids(tables.matches, "id", removed["matches"]),
        **{
            table: exclude_ids(tables[table], column, removed[parent])
            for table, column, parent in PARENT_FOREIGN_KEYS
        },
    )
    team_matches = remaining.teams.selectExpr("id AS team_id", "matches_id")
    candidates = {
        "teams": remaining.teams,
        "players": remaining.players.select("id", "name", "team_id").join(
            team_matches, "team_id", "left"
        ),
    }
    spark = tables.matches.sparkSession
    id_mappings = run_concurrently(
        spark,
        lambda parent: stash(_build_id_mapping(removed[parent], candidates[parent])),
        candidates,
    )
    for parent, id_mapping in zip(candidates, id_mappings):
        remaining = remaining.replace(
            **remap_foreign_keys(tables, parent, id_mapping, remaining)
        )
    return RepairResult(remaining.as_dict(), _count_rows_per_duplicate(removed))


def _get_duplicate_match_rows(
    tables: MatchTables, duplicates: DataFrame
) -> dict[str, DataFrame]:
    """Return, per table, the `id` and any `name` of the rows in each duplicate (`copy_id`) of a match (`kept_id`)."""
    removed = {
        "matches": duplicates.selectExpr(
            "matches_id AS id", "matches_id AS copy_id", "kept_id"
        )
    }
    for table, column, parent in PARENT_FOREIGN_KEYS:
        parent_keys = removed[parent].selectExpr(
            f"id AS {column}", "copy_id", "kept_id"
        )
        name_columns = ["name"] if "name" in tables[table].columns else []
        df = tables[table]
        if table in PARENT_TABLES and not is_small(parent_keys):
            df, _ = split_by_candidate_keys(df, [column], parent_keys.select(column))
        child_rows = df.join(parent_keys, column).select(
            "id", "copy_id", "kept_id", *name_columns
        )
        removed[table] = stash(child_rows) if table in PARENT_TABLES else child_rows
    return removed


def _build_id_mapping(removed: DataFrame, remaining: DataFrame) -> DataFrame:
    """Map each removed team or player `id` to the `new_id` of a remaining row with the same name, if any."""
    ids_by_match_and_name = remaining.groupBy(
        F.col("matches_id").alias("kept_id"), "name"
    ).agg(F.min("id").alias("near"))
    ids_by_name = remaining.groupBy("name").agg(F.min("id").alias("far"))
    joined = splittable_join(removed, ids_by_name, ["name"])
    joined = splittable_join(joined, ids_by_match_and_name, ["kept_id", "name"], "left")
    return joined.select("id", F.coalesce("near", "far").alias("new_id"))


def _count_rows_per_duplicate(removed: dict[str, DataFrame]) -> DataFrame:
    removed_rows = union_by_name(
        removed[table].selectExpr(
            "copy_id AS matches_id", "kept_id", f"'{table}' AS source"
        )
        for table in COUNTED_TABLES
    )
    counts = (
        F.expr(f"count_if(source = '{table}') AS n_{table}") for table in COUNTED_TABLES
    )
    return removed_rows.groupBy("matches_id", "kept_id").agg(*counts)
