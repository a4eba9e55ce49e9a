"""Repair deliveries whose player foreign keys reference another match's roster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.model import BALL_ROLES, MatchTables
from stumpline.operators.context import with_match_id
from stumpline.operators.lookups import (
    join_on_foreign_key,
    with_ball_bucket,
    with_bucket_maps,
)
from stumpline.operators.repairs.edits import RepairResult
from stumpline.scale.pruning import split_by_candidate_keys
from stumpline.scale.scratch import stash

PLAYER_ID_COLUMNS = {role: f"{role}_id" for role in BALL_ROLES}


def relink_to_own_match(tables: MatchTables) -> RepairResult:
    """Remap cross-match player references to the player with the same name in the delivery's own match.

    A reference is left unchanged if no such player exists. The report has one row per delivery and `role` with a
    cross-match reference.
    """
    lineups = stash(_collect_lineups(tables))
    cross_match_players = stash(find_cross_match_players(tables, lineups))
    # Shuffle only the deliveries that may have a cross-match reference, and only once.
    candidates, unaffected = split_by_candidate_keys(
        tables.deliveries,
        PLAYER_ID_COLUMNS.values(),
        cross_match_players.select("old_player_id"),
    )
    affected_lineups = lineups.join(
        cross_match_players, ["stretch", "matches_id"], "left_semi"
    )
    candidates = with_bucket_maps(
        with_ball_bucket(tables, candidates),
        homes=affected_lineups.select("stretch", F.explode("overs"), "matches_id"),
        strays=cross_match_players.select(
            "stretch",
            F.struct("matches_id", "old_player_id"),
            F.struct("name", "new_player_id"),
        ),
    )
    lookup_exprs = (
        f"try_element_at(strays, struct(own_match AS matches_id, {id_col} AS old_player_id)) AS stray_{role}"
        for role, id_col in PLAYER_ID_COLUMNS.items()
    )
    columns = tables.deliveries.columns
    candidates_with_match = candidates.withColumn(
        "own_match", F.expr("try_element_at(homes, over_id)")
    )
    resolved = stash(
        candidates_with_match.selectExpr(*columns, "own_match", *lookup_exprs)
    )

    stack_args = ", ".join(
        f"'{role}', {id_col}, stray_{role}"
        for role, id_col in PLAYER_ID_COLUMNS.items()
    )
    report = (
        resolved.selectExpr(
            "id",
            "own_match",
            f"stack({len(PLAYER_ID_COLUMNS)}, {stack_args}) AS (role, old_player_id, stray)",
        )
        .filter("stray IS NOT NULL")
        .selectExpr(
            "id AS delivery_id",
            "role",
            "own_match AS matches_id",
            "old_player_id",
            "stray.*",
        )
    )
    remapped = resolved.withColumns(
        {
            id_col: F.coalesce(f"stray_{role}.new_player_id", id_col)
            for role, id_col in PLAYER_ID_COLUMNS.items()
        }
    )
    return RepairResult(
        {"deliveries": unaffected.union(remapped.select(columns))}, report
    )


def find_cross_match_players(
    tables: MatchTables, lineups: DataFrame | None = None
) -> DataFrame:
    """Map each cross-match `old_player_id` to the same-name `new_player_id` in the match, per bucket and match."""
    team_matches = tables.teams.selectExpr("id AS team_id", "matches_id AS home")
    rosters = tables.players.join(team_matches, "team_id").selectExpr(
        "id AS old_player_id", "name", "home"
    )
    lineups = _collect_lineups(tables) if lineups is None else lineups
    referenced_players = lineups.select(
        "stretch", "matches_id", F.explode("players").alias("old_player_id")
    )
    cross_match_players = join_on_foreign_key(
        tables,
        referenced_players,
        "deliveries.batter_id",
        rosters,
        "inner",
        key="old_player_id",
    )
    cross_match_players = stash(
        cross_match_players.filter("home <> matches_id").drop("home")
    )
    candidates, _ = split_by_candidate_keys(
        rosters.withColumn("entry", F.xxhash64("home", "name")),
        ["entry"],
        cross_match_players.select(
            F.xxhash64(
                F.col("matches_id").cast(team_matches.schema["home"].dataType), "name"
            ).alias("entry")
        ),
    )
    replacement_ids = candidates.groupBy(F.col("home").alias("matches_id"), "name").agg(
        F.min("old_player_id").alias("new_player_id")
    )
    return cross_match_players.join(replacement_ids, ["matches_id", "name"], "left")


def _collect_lineups(tables: MatchTables) -> DataFrame:
    """Collect the `overs` and `players` referenced by deliveries, per bucket (`stretch`) and match."""
    collect_exprs = ", ".join(
        f"collect_set({id_col})" for id_col in PLAYER_ID_COLUMNS.values()
    )
    deliveries = with_ball_bucket(tables, tables.deliveries)
    overs = deliveries.groupBy("stretch", "over_id").agg(
        F.expr(f"array_distinct(concat({collect_exprs})) AS players")
    )
    return (
        with_match_id(tables, overs)
        .repartition("stretch")
        .groupBy("stretch", "matches_id")
        .agg(
            F.collect_set("over_id").alias("overs"),
            F.array_distinct(F.flatten(F.collect_list("players"))).alias("players"),
        )
    )
