"""Read whole files as rows. Listing and reading run on executors and include all files, of any name, size or number.

Spark's built-in file sources skip empty files and names starting with `.` or `_`, and hold the listing on the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stumpline.scale.scratch import stash
from stumpline.scale.sizing import repartition_by_size
from stumpline.scale.workers import pickle_module_by_value
from stumpline.sources.filesystem import Folder

pickle_module_by_value(__name__)

BATCH_BYTES = 8 << 20
TASK_BYTES = 128 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
OPEN_COST_BYTES = 32 << 10
# Close to the maximum size of a single row.
MAX_FILE_BYTES = 1 << 30

ENTRIES_SCHEMA = pa.schema(
    {"name": "string", "path": "string", "length": "int64", "is_folder": "bool"}
)
CONTENTS_SCHEMA = pa.schema({"name": "string", "content": "binary"})


class Storage:
    """Arrow file system access to a fully qualified Hadoop location, usable on both the driver and executors."""

    def __init__(self, location: str):
        self._uri = quote(re.sub(r"^s3[an]:", "s3:", location), safe="/:@")

    def open(self) -> tuple[FileSystem, str]:
        """Return the file system and the location's path within it."""
        return FileSystem.from_uri(self._uri)


class FileListing:
    """A point-in-time listing of one file, or of all files under a folder.

    `entries` holds each file's `name` relative to the folder, its `path` within `storage`, and its `length`.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.storage = Storage(Folder(spark, location).location)
        self.entries = _list_by_level(spark, self.storage)

    def read(
        self, entries: DataFrame | None = None, expansion_factor: int = 1
    ) -> DataFrame:
        """Return `name` and `content` for all files, or for the given `entries`. Content is null for files over 1 GiB.

        `expansion_factor` is the expected downstream growth in data size; higher values assign fewer files per task.
        """
        storage = self.storage
        entries = self.entries if entries is None else entries

        def read_contents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[str, bytes | None]]:
            fs, _ = storage.open()
            for entry in iter_rows(batches):
                with fs.open_input_stream(entry["path"], compression=None) as file:
                    yield entry["name"], (
                        file.readall() if entry["length"] <= MAX_FILE_BYTES else None
                    )

        estimated_bytes = (
            entries.agg(
                F.sum(expansion_factor * F.col("length") + OPEN_COST_BYTES)
            ).first()[0]
            or 0
        )
        repartitioned = repartition_by_size(
            entries, "length", "name", least_tasks=estimated_bytes // TASK_BYTES
        )
        return repartitioned.mapInArrow(
            lambda batches: to_record_batches(read_contents(batches), CONTENTS_SCHEMA),
            from_arrow_schema(CONTENTS_SCHEMA),
        )


def write_files(contents: DataFrame, folder: str) -> int:
    """Write each `content` under its relative `name` in a new `folder`, and return the number of files written.

    Task retries are idempotent: they write the same bytes to the same paths.
    """
    target = Folder(contents.sparkSession, folder)
    if target.children():
        raise FileExistsError(f"{target.location} is not empty")
    target.create()
    storage = Storage(target.location)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = storage.open()
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                if {"", ".", ".."} & set(name.split("/")):
                    raise ValueError(
                        f"'{name}' is not the name of a file inside the folder"
                    )
                if "/" in name:
                    fs.create_dir(f"{root}/{name.rpartition('/')[0]}")
                with fs.open_output_stream(f"{root}/{name}", compression=None) as file:
                    file.write(content.as_py() or b"")
            yield pa.record_batch({"files": [batch.num_rows]})

    return (
        contents.select("name", "content")
        .mapInArrow(write_partition, "files long")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts one at a time, to avoid copying all large values at once."""
    for batch in batches:
        for values in zip(*batch.columns):
            yield {
                name: value.as_py() for name, value in zip(batch.column_names, values)
            }


def to_record_batches(
    rows: Iterable[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into Arrow record batches, flushing at `BATCH_BYTES` regardless of row count."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) for value in row if isinstance(value, str | bytes | list)
        )
        if buffer_size >= BATCH_BYTES:
            yield pa.record_batch(
                [list(column) for column in zip(*buffer)], schema=schema
            )
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch([list(column) for column in zip(*buffer)], schema=schema)


def _list_by_level(spark: SparkSession, storage: Storage) -> DataFrame:
    """List files breadth-first, with each Spark job listing the folders found by the previous one."""

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fs, root = storage.open()
        for folder in iter_rows(batches):
            for file_info in fs.get_file_info(FileSelector(folder["path"])):
                yield _make_entry(
                    file_info, file_info.path.removeprefix(root).lstrip("/")
                )

    fs, root = storage.open()
    root_info = fs.get_file_info(root)
    if root_info.type == FileType.NotFound:
        raise FileNotFoundError(root)
    level = spark.createDataFrame(
        pa.table(
            [[value] for value in _make_entry(root_info, root_info.base_name)],
            schema=ENTRIES_SCHEMA,
        )
    )
    entries = level
    num_folders = int(root_info.type == FileType.Directory)
    while num_folders:
        parents = level.where("is_folder").repartition(
            min(num_folders, 4 * spark.sparkContext.defaultParallelism)
        )
        level = stash(
            parents.mapInArrow(
                lambda batches: to_record_batches(
                    list_children(batches), ENTRIES_SCHEMA
                ),
                level.schema,
            )
        )
        entries = entries.union(level)
        num_folders = level.where("is_folder").count()
    return entries.where("NOT is_folder").drop("is_folder")


def _make_entry(file_info: FileInfo, name: str) -> tuple[str, str, int, bool]:
    return (
        name,
        file_info.path,
        file_info.size or 0,
        file_info.type == FileType.Directory,
    )
