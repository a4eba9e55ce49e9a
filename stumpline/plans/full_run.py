"""End-to-end pipeline from downloaded archives to reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stumpline.functions.scoring import REPORT_YEAR
from stumpline.plans.loading import LoadCounts, load_documents
from stumpline.plans.reporting import (
    run_sql_reports,
    standard_report_files,
    build_standard_reports,
)
from stumpline.sources.archives import members_to_documents, read_archives
from stumpline.sources.match_store import MatchStore
from stumpline.sources.table_folder import TableFolder

log = logging.getLogger(__name__)


class FullRun(NamedTuple):
    counts: LoadCounts
    reports: dict[str, DataFrame]


class SavedRun(NamedTuple):
    counts: LoadCounts
    reports: TableFolder


def run_from_archives(
    spark: SparkSession,
    archives: str,
    store_location: str,
    year: int = REPORT_YEAR,
    load_id: str | None = None,
) -> FullRun:
    """Extract `archives`, overwrite all tables in the store with the valid documents, and build the standard reports.

    Unreadable archives and invalid documents are quarantined and counted as failed.
    """
    store = MatchStore(spark, store_location)
    return FullRun(
        _load_archives(store, archives, load_id),
        build_standard_reports(store.tables(), year),
    )


def load_and_save_reports(
    spark: SparkSession,
    archives: str,
    store_location: str,
    files: Sequence[Path] | None = None,
    year: int = REPORT_YEAR,
    load_id: str | None = None,
) -> SavedRun:
    """Load as in `run_from_archives`, then run the SQL `files` (default: standard reports) and save the full results.

    Reports are written to the store's `reports` subfolder. A failed report is recorded in the report log and does
    not stop the others.
    """
    store = MatchStore(spark, store_location)
    counts = _load_archives(store, archives, load_id)
    reports_folder = TableFolder(spark, f"{store.folder.location}/reports")
    run_sql_reports(
        store.tables(),
        standard_report_files() if files is None else files,
        reports_folder,
        {"year": year},
    )
    return SavedRun(counts, reports_folder)


def _load_archives(store: MatchStore, archives: str, load_id: str | None) -> LoadCounts:
    counts = load_documents(
        store,
        members_to_documents(read_archives(store.folder.spark, archives)),
        load_id,
    ).counts()
    log.info(
        "Loaded %d documents into %s; %d failed",
        counts.loaded,
        store.folder.location,
        counts.failed,
    )
    return counts
