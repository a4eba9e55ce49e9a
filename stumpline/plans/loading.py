"""Load match documents into a `MatchStore`.

Each load parses its documents once into staged Parquet records, derives the nine tables and the quarantine from
them, and publishes everything together, so each document loads atomically. Rerunning an interrupted load with the
same `load_id` reuses completed work, provided the input and options are unchanged. Rerunning a completed load is
idempotent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.operators.documents.flatten import to_tables
from stumpline.operators.documents.records import (
    trim_to_match_finish,
    parse_match_records,
)
from stumpline.operators.documents.validation import select_accepted, select_rejected
from stumpline.operators.documents.versions import (
    VERSION_ORDER,
    get_latest_versions,
    drop_stale_versions,
)
from stumpline.sources.match_store import MatchStore
from stumpline.sources.table_folder import new_load_id

STAGED_RECORDS = "staged_records"


class LoadCounts(NamedTuple):
    """Counts of loaded and quarantined documents."""

    loaded: int
    failed: int


class StagedLoad(NamedTuple):
    """The staged records of a load."""

    records: DataFrame

    def counts(self) -> LoadCounts:
        return LoadCounts(
            *self.records.agg(F.count_if(F.isnull("reason")), F.count("reason")).first()
        )


def load_documents(
    store: MatchStore,
    documents: DataFrame,
    load_id: str | None = None,
    require_event: bool = True,
    closing_only: bool = False,
    full_schema: bool = False,
    ledger: Callable[[DataFrame], DataFrame] | None = None,
) -> StagedLoad:
    """Overwrite the entire `store` with `documents`.

    If `require_event` is false, matches outside any competition are also loaded. `closing_only` keeps only the finish
    of each match. `full_schema` also populates the `meta`, `officials` and `registry` tables. The store persists these
    three options for later merges and backfills. The `ledger` callback builds the ledger table from the staged
    records, which retain all document columns.
    """
    options = {
        "require_event": require_event,
        "closing_only": closing_only,
        "full_schema": full_schema,
    }
    load_id = _fingerprint_load(load_id, documents, options)
    records = store.folder.stage(
        STAGED_RECORDS, _parse_records(documents, **options), load_id
    )
    store.replace_all(
        to_tables(select_accepted(records)),
        select_rejected(records),
        options,
        load_id,
        ledger and ledger(records),
    )
    return StagedLoad(records)


def replace_year(
    store: MatchStore, documents: DataFrame, year: int, load_id: str | None = None
) -> StagedLoad:
    """Overwrite one year of `store` with that year's `documents`. Files for other years are not read or written."""
    load_id = _fingerprint_load(load_id, documents, year)
    is_rejected_or_in_year = F.col("reason").isNotNull() | (
        F.year("match_date") == year
    )
    records = store.folder.stage(
        STAGED_RECORDS,
        _parse_records(documents, **store.load_options).filter(is_rejected_or_in_year),
        load_id,
    )
    store.replace_year(
        year,
        to_tables(select_accepted(records)),
        _find_new_rejects(store, records),
        load_id,
    )
    return StagedLoad(records)


def merge_updates(
    store: MatchStore, updates: DataFrame, load_id: str | None = None
) -> StagedLoad:
    """Upsert matches, inserting new ones and replacing corrected ones along with all their child rows.

    An update is applied only if it is valid and newer than the stored version, so updates can be reordered, rebatched
    or replayed safely. Write cost scales with the size of the updates, not the size of the store.
    """
    load_id = _fingerprint_load(load_id, updates, "merge")
    versions = get_latest_versions(
        _parse_records(
            updates.select("doc_id", *VERSION_ORDER, "body"), **store.load_options
        )
    )
    existing_matches = None
    if store.exists:
        existing_matches = store.current_matches().join(
            updates.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        versions = drop_stale_versions(versions, existing_matches)
    records = store.folder.stage(STAGED_RECORDS, versions, load_id)
    superseded_matches = (
        None
        if existing_matches is None
        else existing_matches.join(select_accepted(records), "doc_id", "left_semi")
    )
    store.replace_matches(
        superseded_matches,
        to_tables(select_accepted(records)),
        _find_new_rejects(store, records),
        load_id,
    )
    return StagedLoad(records)


def _fingerprint_load(load_id: str | None, df: DataFrame, options: object) -> str:
    """Append a hash of the input rows and options to `load_id`, so stale staged output is never reused.

    This costs one extra scan of the input, without parsing. A load without an id cannot be resumed, so it gets a new
    id and skips the scan.
    """
    if load_id is None:
        return new_load_id()
    checksum = df.agg(
        F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(20)"))
    ).first()
    return f"{load_id}-{hashlib.sha256(repr((*checksum, options)).encode()).hexdigest()[:16]}"


def _parse_records(
    documents: DataFrame,
    require_event: bool = True,
    closing_only: bool = False,
    full_schema: bool = False,
) -> DataFrame:
    records = parse_match_records(documents, require_event, with_people=full_schema)
    return trim_to_match_finish(records) if closing_only else records


def _find_new_rejects(store: MatchStore, records: DataFrame) -> DataFrame:
    """Return the rejected `records` that are not already quarantined."""
    rejects = select_rejected(records)
    if not store.exists:
        return rejects
    dedup_key = F.struct("doc_id", "update_id", "body_sha256").alias("identity")
    quarantined_keys = store.quarantine().select(dedup_key)
    return (
        rejects.select("*", dedup_key)
        .join(quarantined_keys, "identity", "left_anti")
        .drop("identity")
    )
