"""Storage for the nine match tables, partitioned by year, and their quarantine table.

Every change commits atomically across all tables, so readers never see a partial match. A change writes only its
own rows: replaced matches and years are filtered out at read time (merge-on-read) until `compact` rewrites the tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.model import DETAIL_TABLES, MatchTables, match_key
from stumpline.scale.sizing import is_small
from stumpline.session import SAFETY_DEFAULTS, apply_defaults
from stumpline.sources.table_folder import WRITTEN_IN, TableFolder

QUARANTINE = "quarantine"
# Optional audit table with the outcome for each file in the last full refresh.
LEDGER = "ledger"
# Tombstone table with the `matches_id` of each match replaced by an update, and the version that wrote it (`stood_in`).
REPLACED_MATCHES = "replaced_matches"
# Metadata key for the mapping from each year to the version that last overwrote it.
REPLACED_YEARS = "replaced_years"
# Metadata key for the version of the last full rewrite.
LAST_REWRITE = "last_rewrite"
# Metadata key for the version up to which loads have been compacted.
LAST_COMPACTION = "last_compaction"
# Metadata key for the options of the last full refresh.
LOAD_OPTIONS = "load_options"


class MatchStore:
    """A snapshot of the matches at `location`, as of when it was opened or last modified through this object."""

    def __init__(self, spark: SparkSession, location: str):
        self.folder = TableFolder(apply_defaults(spark, SAFETY_DEFAULTS), location)

    @property
    def exists(self) -> bool:
        return "matches" in self.folder

    @property
    def load_options(self) -> Mapping[str, bool]:
        """The options used to convert the stored documents into rows."""
        return self.folder.notes.get(LOAD_OPTIONS, {})

    def tables(self) -> MatchTables:
        """Return a snapshot of the current tables, unaffected by later changes to the store."""
        snapshot = copy(self.folder)
        return MatchTables(
            lambda table: _read_current_rows(snapshot, table).drop(WRITTEN_IN),
            "meta" in snapshot,
        )

    def quarantine(self) -> DataFrame:
        """Return the `doc_id`, `update_id`, `reason` and original `body` of every rejected document."""
        return self.folder.read(QUARANTINE)

    def current_matches(self) -> DataFrame:
        """Return the current matches, each with its `written_in` version."""
        return _read_current_rows(self.folder, "matches")

    def replace_all(
        self,
        tables: MatchTables,
        rejects: DataFrame,
        load_options: Mapping[str, bool],
        load_id: str | None = None,
        ledger: DataFrame | None = None,
    ) -> None:
        """Overwrite the entire store with `tables`, `rejects` and the optional `ledger`."""
        version = self.folder.version + 1
        notes = {
            LAST_REWRITE: version,
            LAST_COMPACTION: version,
            REPLACED_YEARS: {},
            LOAD_OPTIONS: load_options,
        }
        frames = _repartition_for_write(tables, rejects) | (
            {} if ledger is None else {LEDGER: ledger.hint("rebalance")}
        )
        optional_tables = [REPLACED_MATCHES, LEDGER, *DETAIL_TABLES]
        self.folder.publish(
            frames,
            drop=optional_tables,
            notes=notes,
            partition_by="year",
            load_id=load_id,
        )

    def replace_year(
        self, year: int, tables: MatchTables, rejects: DataFrame, load_id: str
    ) -> None:
        """Overwrite the `year` partition with `tables`, which must contain only matches from that year."""
        notes = {
            REPLACED_YEARS: {
                **self.folder.notes.get(REPLACED_YEARS, {}),
                str(year): self.folder.version + 1,
            }
        }
        self.folder.publish(
            append=_repartition_for_write(tables, rejects),
            notes=notes,
            partition_by="year",
            load_id=load_id,
        )

    def replace_matches(
        self,
        replaced: DataFrame | None,
        tables: MatchTables,
        rejects: DataFrame,
        load_id: str,
    ) -> None:
        """Append `tables`, and soft-delete the `replaced` matches (from `current_matches`) and their child rows."""
        frames = _repartition_for_write(tables, rejects)
        if replaced is not None:
            frames[REPLACED_MATCHES] = (
                replaced.select("id", WRITTEN_IN)
                .toDF("matches_id", "stood_in")
                .hint("rebalance")
            )
        self.folder.publish(append=frames, partition_by="year", load_id=load_id)

    def compact(self) -> None:
        """Rewrite the store as one load, so that readers no longer filter replaced rows or open many small files."""
        ledger = self.folder.read(LEDGER) if LEDGER in self.folder else None
        self.replace_all(
            self.tables(), self.quarantine(), self.load_options, ledger=ledger
        )

    def compact_recent(self, after: int | None = None) -> None:
        """Compact loads newer than version `after` into one. Defaults to the last compaction or full refresh."""
        folder = self.folder
        base_version = folder.notes.get(LAST_COMPACTION, 0) if after is None else after

        def filter_recent(df: DataFrame) -> DataFrame:
            return df.filter(F.col(WRITTEN_IN) > base_version).drop(WRITTEN_IN)

        tables = MatchTables(
            lambda table: filter_recent(_read_current_rows(folder, table)),
            "meta" in folder,
        )
        compacted = _repartition_for_write(
            tables, filter_recent(folder.read(QUARANTINE, with_version=True))
        )
        if REPLACED_MATCHES in folder:
            tombstones = filter_recent(folder.read(REPLACED_MATCHES, with_version=True))
            compacted[REPLACED_MATCHES] = tombstones.filter(
                F.col("stood_in") <= base_version
            ).hint("rebalance")
        notes = {LAST_COMPACTION: folder.version + 1}
        folder.publish(
            append=compacted,
            append_to_version=base_version,
            notes=notes,
            partition_by="year",
        )


def _read_current_rows(folder: TableFolder, table: str) -> DataFrame:
    df = folder.read(table, with_version=True)
    for year, version in folder.notes.get(REPLACED_YEARS, {}).items():
        df = df.filter(f"year <> {int(year)} OR {WRITTEN_IN} >= {int(version)}")
    if REPLACED_MATCHES not in folder:
        return df
    tombstones = folder.read(REPLACED_MATCHES).toDF(match_key(table), WRITTEN_IN)
    return df.join(tombstones, tombstones.columns, "left_anti").select(df.columns)


def _repartition_for_write(
    tables: MatchTables, rejects: DataFrame
) -> dict[str, DataFrame]:
    """Rebalance tables to avoid small files. A large deliveries table yields well-sized files without a shuffle."""
    frames = {
        name: (
            table
            if name == "deliveries" and not is_small(table)
            else table.hint("rebalance", "year")
        )
        for name, table in (tables.as_dict() | tables.details()).items()
    }
    return {**frames, QUARANTINE: rejects.hint("rebalance")}
