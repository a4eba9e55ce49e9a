"""Deduplicate rows in the players table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.functions.scoring import long_or_zero
from stumpline.model import MatchTables, get_referencing_columns
from stumpline.operators.frames import union_by_name
from stumpline.operators.repairs.edits import (
    RepairResult,
    remap_foreign_keys,
    exclude_ids,
)
from stumpline.scale.scratch import stash
from stumpline.scale.skew import splittable_join


def dedupe_players(tables: MatchTables) -> RepairResult:
    """Deduplicate players by `team_id` and `name`, keeping the lowest id and remapping foreign keys to it.

    The report lists each retained row with its group size (`copies`) and its reference count after remapping (`links`).
    """
    players = stash(
        tables.players.select("id", "team_id", "name").join(
            _count_player_references(tables), "id", "left"
        )
    )
    # Rows with a null name are never treated as duplicates.
    canonical_players = players.groupBy(
        "team_id", "name", F.expr("if(name IS NULL, id, NULL) AS unnamed")
    ).agg(
        F.min("id").alias("new_id"),
        F.count("*").alias("copies"),
        F.sum(long_or_zero("links")).alias("links"),
    )
    duplicate_groups = canonical_players.filter("copies > 1").select(
        "team_id", "name", "new_id"
    )
    duplicates = stash(
        splittable_join(players, duplicate_groups, ["team_id", "name"]).filter(
            "id <> new_id"
        )
    )
    # Most duplicates are unreferenced. Filtering those out often makes the id mapping small enough to broadcast.
    remapped = remap_foreign_keys(
        tables,
        "players",
        stash(duplicates.filter("links > 0").select("id", "new_id")),
        tables,
    )
    report = canonical_players.selectExpr(
        "new_id AS id", "team_id", "name", "copies", "links"
    )
    return RepairResult(
        {**remapped, "players": exclude_ids(tables.players, "id", duplicates)}, report
    )


def _count_player_references(tables: MatchTables) -> DataFrame:
    references = union_by_name(
        tables[table].select(F.explode(F.array(*columns)).alias("id"))
        for table, columns in get_referencing_columns("players").items()
    )
    return references.groupBy("id").agg(F.count("*").alias("links"))
