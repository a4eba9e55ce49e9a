"""Queries that load or publish tables and return results computed from the written data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stumpline.functions.scoring import REPORT_YEAR
from stumpline.operators.documents.assembling import build_match_documents
from stumpline.operators.documents.flatten import to_tables
from stumpline.operators.documents.records import (
    trim_to_match_finish,
    parse_valid_records,
)
from stumpline.operators.documents.validation import validate_documents
from stumpline.operators.players.strike_rates import batter_totals, top_batters
from stumpline.operators.quality import inventory
from stumpline.operators.quality.keys import profile_null_counts
from stumpline.plans import loading, reporting
from stumpline.plans.full_run import run_from_archives
from stumpline.plans.views import register_tables
from stumpline.queries.inputs import (
    archive_members,
    match_files,
    match_updates,
    get_output_folder,
    get_output_store,
    stored_tables,
)
from stumpline.scale.scratch import new_scratch_path
from stumpline.scale.sizing import scale_tasks_for, ensure_parallelism
from stumpline.scale.skew import estimated_rows
from stumpline.sources.archives import members_to_documents
from stumpline.sources.datasets import table_path
from stumpline.sources.match_store import MatchStore
from stumpline.sources.parquet import write_parquet


def _load_store(
    spark: SparkSession, data_dir: str, output: str | None, **options: bool
) -> MatchStore:
    store = get_output_store(spark, output)
    loading.load_documents(store, match_files(spark, data_dir), **options)
    return store


def archives_to_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline: unpack the archives, overwrite all tables and union the three standard reports.

    Returns `team_win_records`, `best_teams` and `strike_rate_leaders` for the newly written store, identified by
    `report`. Columns missing from a report are null. Corrupt archives and invalid members are quarantined and
    counted in the log, and never fail the run.
    """
    run = run_from_archives(
        spark,
        table_path(data_dir, "match_archives"),
        output or new_scratch_path(spark, "store"),
    )
    return reporting.union_reports(run.reports)


def unpack_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the bytes of every archive member to the `members` table, and return their sizes and checksums.

    One row per `archive_name` and `member`, with status 'ok'. An archive that cannot be read in full produces a
    single 'unreadable' row instead, so that a partial download is never treated as complete.
    """
    df = archive_members(spark, data_dir).selectExpr(
        "*", "bigint(length(content)) AS n_bytes", "sha2(content, 256) AS sha256"
    )
    return (
        get_output_folder(spark, output, "members")
        .publish({"members": df})
        .read("members")
        .drop("content")
    )


def load_match_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all match files as a full refresh, and count the written rows by table and year.

    Each document loads in full or not at all, and copies under other names are not deduplicated. `match_count` is
    the number of matches that the `row_count` rows of a table and year belong to.
    """
    return inventory.count_rows_per_year(_load_store(spark, data_dir, output).tables())


def load_full_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the match files with the full schema, register SQL views, and summarise `meta`, `officials` and `registry`.

    One row per document version in `meta`, per umpire in `officials`, and per person id and player name in
    `registry`, each with its `row_count`. Registry rows also have the `balls` faced and `runs` scored under that id,
    which distinguishes players with the same name. Missing or wrongly typed details never invalidate a document.
    """
    tables = _load_store(spark, data_dir, output, full_schema=True).tables()
    register_tables(tables)
    return inventory.detail_summaries(tables)


def export_match_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the tables as one JSON document per match, and validate the exported documents.

    The documents are written to `match_files.parquet` in a new data directory, `output`, from which they can be
    reloaded. One row per `matches_id`, with the written `body`, its counts of roster entries, balls and wickets, and
    the `reason` a load would quarantine it, if any.
    """
    output_path = table_path(output or new_scratch_path(spark, "export"), "match_files")
    tables = stored_tables(spark, data_dir)
    with scale_tasks_for(tables.deliveries, count=estimated_rows):
        documents_df = build_match_documents(tables).selectExpr(
            "*", "matches_id || '.json' AS doc_id"
        )
        write_parquet(documents_df, output_path)
    exported_df = ensure_parallelism(
        spark.read.schema(documents_df.schema).parquet(output_path)
    )
    return validate_documents(exported_df).select(
        "matches_id", "body", "n_players", "n_deliveries", "n_wickets", "reason"
    )


def upsert_match_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the match files, upsert the updates, and summarise the resulting state of each match.

    One row per `doc_id`. The most recently saved valid update is applied, with ties broken by highest `update_id`;
    `update_id` is null if the original file is still current. That version replaces the match in all nine tables,
    even if its year changes. Invalid updates are quarantined.
    """
    store = _load_store(spark, data_dir, output)
    loading.merge_updates(store, match_updates(spark, data_dir))
    return inventory.match_summaries(store.tables())


def replace_one_year(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Load the match files, backfill one year from the archives, and count the rows by table and year.

    The year's existing matches are overwritten with the archives' valid documents for that year, however few there
    are. Files for other years are not rewritten.
    """
    store = _load_store(spark, data_dir, output)
    loading.replace_year(
        store, members_to_documents(archive_members(spark, data_dir)), year
    )
    return inventory.count_rows_per_year(store.tables())


def closing_slice(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load only each match's finish into a store that the reports can read, and summarise each finish.

    The finish is the last innings' overs, the last over's balls, and the last ball's wickets and extras. One row
    per `doc_id`, with those row counts and the final over's number, runs off the bat and last batter.
    """
    return inventory.match_finishes(
        _load_store(spark, data_dir, output, closing_only=True).tables()
    )


def closing_strike_rate_leaders(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the strike-rate leaders using only each match's last over, read directly from the match files."""
    closing_tables = to_tables(
        trim_to_match_finish(parse_valid_records(match_files(spark, data_dir)))
    )
    return top_batters(batter_totals(closing_tables), year)


def register_store_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all thirteen tables as temporary views, and profile the completeness of each column.

    One row per table and column, with its type and null count. `meta`, `officials`, `registry` and `outcome` are
    declared but empty, except that a full-schema store populates the first three. Existing views with the same
    names are replaced.
    """
    return profile_null_counts(register_tables(stored_tables(spark, data_dir)))
