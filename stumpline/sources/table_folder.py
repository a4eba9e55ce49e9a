"""Versioned Parquet tables under one folder, with atomic multi-table commits.

Spark commits one table at a time, and an overwrite deletes the old rows before the new ones exist. Each write
therefore goes to a new subfolder, and a small versioned manifest then lists the subfolders that make up the tables:

    <folder>/<table>/written_in=<version>/written_by=<load id>.<attempt>/...parquet
    <folder>/_versions/<version>.json

Files are never deleted, so concurrent readers are unaffected. Assumes a single writer at a time.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import count
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stumpline.scale.workers import run_concurrently
from stumpline.session import WRITE_DEFAULTS, get_unset_defaults, with_settings
from stumpline.sources.filesystem import Folder
from stumpline.sources.parquet import write_parquet

# Partition column holding the version in which a row was committed.
WRITTEN_IN = "written_in"


def new_load_id() -> str:
    return f"run-{uuid4().hex[:16]}"


class TableFolder:
    """A snapshot of the tables in a folder, as of when it was opened or last committed through this object.

    `version` is the number of commits so far, and `notes` holds the metadata that writers committed with the tables.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.location
        self.version = _find_latest_version(self._folder)
        manifest = (
            json.loads(self._folder.read_text(_version_file_path(self.version)))
            if self.version
            else {}
        )
        self.notes: Mapping[str, Any] = manifest.get("notes", {})
        self._tables: Mapping[str, dict] = manifest.get("tables", {})

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def paths(self, table: str) -> list[str]:
        """Return the plain Parquet folders that make up a table, oldest first."""
        return [f"{self.location}/{part}" for _, part in self._parts(table)]

    def versions(self, table: str) -> list[int]:
        """Return the commit version of each folder in `paths`."""
        return [version for version, _ in self._parts(table)]

    def read(self, table: str, with_version: bool = False) -> DataFrame:
        """Read a table, including the `written_in` column if `with_version` is set."""
        if table not in self:
            raise FileNotFoundError(
                f"No table '{table}' has been published in {self.location}"
            )
        schema = StructType.fromJson(self._tables[table]["schema"])
        read_schema = (
            StructType(list(schema)).add(WRITTEN_IN, "long").add("written_by", "string")
        )
        reader = self.spark.read.schema(read_schema).option(
            "basePath", f"{self.location}/{table}"
        )
        columns = [*schema.names, WRITTEN_IN] if with_version else schema.names
        return reader.parquet(*self.paths(table)).selectExpr(
            *(f"`{name.replace('`', '``')}`" for name in columns)
        )

    def publish(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        *,
        append_to_version: int | None = None,
        drop: Sequence[str] = (),
        notes: Mapping[str, Any] | None = None,
        partition_by: str | None = None,
        load_id: str | None = None,
    ) -> TableFolder:
        """Overwrite, append to and drop tables in one commit, partitioning those that have the `partition_by` column.

        With `append_to_version`, the appended rows replace all rows appended after that version.
        Retrying with the `load_id` of an interrupted run writes only its unfinished tables, unless there has
        been another commit since, which may have made its completed writes stale.
        """
        replace, append, load_id = replace or {}, append or {}, load_id or new_load_id()
        frames = {**replace, **append}
        version = self.version + 1
        with with_settings(self.spark, get_unset_defaults(self.spark, WRITE_DEFAULTS)):
            parts = run_concurrently(
                self.spark,
                lambda entry: self._write(*entry, load_id, partition_by),
                frames.items(),
            )

        tables = {
            table: entry for table, entry in self._tables.items() if table not in drop
        }
        for (table, df), part in zip(frames.items(), parts):
            retained_parts = (
                self._parts(table, append_to_version) if table in append else []
            )
            tables[table] = {
                "schema": df.schema.jsonValue(),
                "parts": [*retained_parts, (version, part)],
            }
        notes = {**self.notes, **(notes or {})}
        self._folder.create_text(
            _version_file_path(version), json.dumps({"tables": tables, "notes": notes})
        )
        self.version, self._tables, self.notes = version, tables, notes
        return self

    def stage(self, name: str, df: DataFrame, load_id: str) -> DataFrame:
        """Write an intermediate result for the next commit, unless `load_id` already wrote it, and read it back."""
        with with_settings(self.spark, get_unset_defaults(self.spark, WRITE_DEFAULTS)):
            part = self._write(name, df, load_id, partition_by=None)
        return self.spark.read.schema(df.schema).parquet(f"{self.location}/{part}")

    def unused_paths(self) -> list[str]:
        """Return subfolders not referenced by the current version, safe to delete once no run is reading or resuming."""
        folder = self._folder
        referenced_parts = {
            part for table in self._tables for _, part in self._parts(table)
        }
        all_parts = (
            f"{table}/{version}/{attempt}"
            for table in folder.children()
            if not table.startswith("_")
            for version in folder.children(table)
            if version.startswith(f"{WRITTEN_IN}=")
            for attempt in folder.children(f"{table}/{version}")
        )
        return [
            f"{self.location}/{part}"
            for part in all_parts
            if part not in referenced_parts
        ]

    def _parts(
        self, table: str, max_version: int | None = None
    ) -> list[tuple[int, str]]:
        """Return the version and subfolder of each write to a table, optionally up to and including `max_version`."""
        parts = self._tables[table]["parts"] if table in self else []
        return [
            (version, part)
            for version, part in parts
            if max_version is None or version <= max_version
        ]

    def _write(
        self, table: str, df: DataFrame, load_id: str, partition_by: str | None
    ) -> str:
        for name in (table, load_id):
            if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", name):
                raise ValueError(
                    f"'{name}' must consist of letters, digits, '_' and '-'"
                )
        for attempt in count(1):
            part = f"{table}/{WRITTEN_IN}={self.version + 1}/written_by={load_id}.{attempt}"
            if not self._folder.exists(part):
                break
            if self._folder.exists(f"{part}/_SUCCESS"):
                return part
        partition_columns = [partition_by] if partition_by in df.columns else []
        write_parquet(df, f"{self.location}/{part}", *partition_columns)
        return part


def _version_file_path(version: int) -> str:
    return f"_versions/{version:012d}.json"


def _find_latest_version(folder: Folder) -> int:
    """Find the latest version by exponential search. Versions are contiguous, and a stream creates too many to list."""
    upper_bound = 1
    while folder.exists(_version_file_path(upper_bound)):
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound),
        True,
        upper_bound // 2,
        key=lambda version: not folder.exists(_version_file_path(version)),
    )
