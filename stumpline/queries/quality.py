"""Data quality audits and repairs for the stored tables. Repairs write new tables and never modify their input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stumpline.model import MatchTables
from stumpline.operators.players.identities import resolve_identities
from stumpline.operators.quality import inventory, keys, reconcile
from stumpline.operators.repairs import duplicate_matches, repeated_players, stray_links
from stumpline.operators.repairs.edits import RepairResult
from stumpline.plans.repairing import repair_all
from stumpline.queries.inputs import get_output_folder, stored_tables
from stumpline.scale.sizing import scale_tasks_for


def _run_and_publish_repair(
    spark: SparkSession,
    data_dir: str,
    mend: Callable[[MatchTables], RepairResult],
    output: str | None,
) -> DataFrame:
    tables = stored_tables(spark, data_dir)
    with scale_tasks_for(tables.deliveries):
        result = mend(tables)
        get_output_folder(spark, output, "repaired").publish(result.tables)
    return result.report


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary key violations and duplicate natural keys in each table.

    `bad_ids` counts null and duplicate ids. `repeated_keys` counts the natural keys, such as a team row's match and
    name, that occur more than once, and `surplus_rows` counts the rows beyond the first for each key.
    """
    return keys.audit_primary_keys(stored_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referential integrity violations for each foreign key.

    `orphans` counts rows with no parent row, and `missing_parents` counts the distinct ids they reference.
    Null foreign keys are not violations and are reported separately in `null_links`.
    """
    return keys.audit_foreign_keys(stored_tables(spark, data_dir))


def check_childless_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parent rows with no child rows, such as a match without an outcome or an over without deliveries.

    Interrupted loads leave these behind. They violate no foreign key, so `check_foreign_keys` cannot detect them.
    """
    return keys.find_childless_rows(stored_tables(spark, data_dir))


def reconcile_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries whose extra runs do not match their itemised extras.

    `difference` is the delivery's `runs_extras` minus the `itemised` sum of its extras rows. Nulls count as 0.
    """
    return reconcile.reconcile_extras(stored_tables(spark, data_dir))


def reconcile_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each recorded winning margin against the ball-by-ball data.

    Only matches with exactly two innings and no method are checked. The `derived` margin is the first innings' lead
    for a win by runs, or the second innings' remaining wickets for a win by wickets.
    """
    return reconcile.reconcile_margins(stored_tables(spark, data_dir))


def check_over_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overs with too many legal balls, or too few before the end of the innings.

    An over has six legal balls unless its match specifies otherwise. A mismatch indicates missing or duplicate
    deliveries.
    """
    return reconcile.find_miscounted_overs(stored_tables(spark, data_dir))


def find_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that differ only in case, surrounding spaces or Unicode form, and so are grouped separately in reports.

    Returns one row per team or player spelling that has a variant. `preferred` is the most frequent spelling, with
    ties broken by sort order.
    """
    return reconcile.name_variants(stored_tables(spark, data_dir))


def resolve_player_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a person id to each player row, merging misspellings and separating people who share a name.

    Rows are matched using teams, genders and dates; see `stumpline.operators.players.identities` for the rules.
    `person_name` is the person's most frequent spelling. A row whose `status` is not 'identified' is unresolved and
    keeps its own id.
    """
    return resolve_identities(stored_tables(spark, data_dir))


def dedupe_players(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate roster entries, write the players and referencing tables, and report the retained rows.

    For each team row and name, the lowest id is retained and all foreign keys are remapped to it. `copies` is the
    number of rows it represents and `links` the number that now reference it. Rows without a name are all retained.
    """
    return _run_and_publish_repair(
        spark, data_dir, repeated_players.dedupe_players, output
    )


def relink_to_own_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remap cross-match player references, write the deliveries, and report the affected references.

    Returns one row per delivery and `role` whose player row belongs to another match. `new_player_id` is the first
    row with that name in the delivery's own match. If there is none, it is null and the reference is left unchanged.
    """
    return _run_and_publish_repair(
        spark, data_dir, stray_links.relink_to_own_match, output
    )


def drop_duplicate_matches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate matches, write all nine tables, and report the removed duplicates.

    Duplicates have the same date, venue, gender, format, team names, ball count and runs; the lowest id is retained.
    Each removed match is reported with its removed child rows. References to those rows are remapped to a remaining
    row with the same name.
    """
    return _run_and_publish_repair(
        spark, data_dir, duplicate_matches.drop_duplicate_matches, output
    )


def repair_stored_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all three repairs, write the nine query-ready tables, and return counts of removed rows.

    The repairs are `relink_to_own_match`, `drop_duplicate_matches` and `dedupe_players`, in that order.
    """
    tables = stored_tables(spark, data_dir)
    return inventory.count_removed_rows(
        tables, repair_all(tables, get_output_folder(spark, output, "repaired"))
    )
