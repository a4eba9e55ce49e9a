"""Run all repairs in a single job and publish a full set of tables."""

from __future__ import annotations

from stumpline.model import MatchTables
from stumpline.operators.repairs.duplicate_matches import drop_duplicate_matches
from stumpline.operators.repairs.edits import RepairResult
from stumpline.operators.repairs.repeated_players import dedupe_players
from stumpline.operators.repairs.stray_links import relink_to_own_match
from stumpline.scale.scratch import stash
from stumpline.scale.sizing import scale_tasks_for
from stumpline.scale.workers import run_concurrently
from stumpline.sources.table_folder import TableFolder


def repair_all(tables: MatchTables, output: TableFolder) -> MatchTables:
    """Publish the nine repaired tables to `output` for downstream queries and return them.

    Cross-match player references are remapped first, so that as few as possible point to rows removed by later steps.
    """

    def apply_repair(tables: MatchTables, repair: RepairResult) -> MatchTables:
        materialized_dfs = run_concurrently(output.spark, stash, repair.tables.values())
        return tables.replace(**dict(zip(repair.tables, materialized_dfs)))

    with scale_tasks_for(tables.deliveries):
        remapped = apply_repair(tables, relink_to_own_match(tables))
        deduplicated = apply_repair(remapped, drop_duplicate_matches(remapped))
        output.publish(
            deduplicated.replace(**dedupe_players(deduplicated).tables).as_dict()
        )
    return MatchTables(output.read)
