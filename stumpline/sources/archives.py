"""Read ZIP archives as one row per member: `archive_name`, `member`, `status` and `content`.

Extraction is all-or-nothing. An archive that cannot be opened or has any corrupt entry produces a single row
with status 'unreadable'. Directories are skipped, and duplicate paths resolve to the last entry.

Work is balanced before decompression, so uncompressed data is never shuffled. A small archive is decompressed once,
by one task. A large one is divided into splits using its central directory, which is read once; tasks then validate
the splits in parallel and, if all are valid, unpack them.
"""

from __future__ import annotations

import io
import lzma
import math
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from zipfile import BadZipFile, ZipFile, ZipInfo

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stumpline.scale.scratch import stash
from stumpline.scale.sizing import repartition_by_size, has_few_splits
from stumpline.scale.workers import pickle_module_by_value
from stumpline.sources.datasets import ARCHIVES_SCHEMA, is_table_path
from stumpline.sources.files import (
    BATCH_BYTES,
    FileListing,
    Storage,
    to_record_batches,
    iter_rows,
)

pickle_module_by_value(__name__)

# Approximate ratio of uncompressed to compressed size for match documents.
EXPANSION_FACTOR = 12
# Lower and upper bounds on the target split size, in compressed bytes per task.
MIN_SPLIT_BYTES = 1 << 20
MOST_SHARE_BYTES = 16 << 20
# Archives above this uncompressed size are validated in a separate pass instead of being buffered in memory.
MOST_HELD_BYTES = 256 << 20

UNREADABLE_ARCHIVE = "unreadable_archive"
MEMBER_SCHEMA = pa.schema(
    {
        "archive_name": "string",
        "member": "string",
        "status": "string",
        "content": "binary",
    }
)
# Central directory metadata for an entry. `counts` is false for directories and superseded duplicate paths.
ENTRY_NUMERIC_FIELDS = (
    "header_offset",
    "compress_type",
    "compress_size",
    "file_size",
    "CRC",
    "flag_bits",
)
ENTRY_TYPE = pa.struct(
    {
        "filename": pa.string(),
        "counts": pa.bool_(),
        **dict.fromkeys(ENTRY_NUMERIC_FIELDS, pa.int64()),
    }
)
# An archive's byte range from `start` to `end` and its entries. The bytes are inline in `content` or read from `path`.
SPLIT_SCHEMA = pa.schema(
    {
        "name": "string",
        "path": "string",
        "start": "int64",
        "end": "int64",
        "content": "binary",
    }
    | {"entries": pa.list_(ENTRY_TYPE)}
)
EMPTY_CENTRAL_DIRECTORY = b"PK\x05\x06" + bytes(18)

# Exceptions raised by the ZIP reader and its codecs for corrupt, encrypted or unsupported data.
CORRUPT_ARCHIVE_ERRORS = (
    BadZipFile,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)
# In-memory reads have no I/O failures, so there an OSError also indicates corruption.
IN_MEMORY_ARCHIVE_ERRORS = (*CORRUPT_ARCHIVE_ERRORS, OSError)

ArchiveMember = tuple[str, str, str, bytes | None]


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read the members of a ZIP file, a folder of ZIP files, or a `.parquet` table of `archive_name, content`."""
    if is_table_path(location):
        return unpack_archives(spark.read.schema(ARCHIVES_SCHEMA).parquet(location))
    return unpack_archive_files(FileListing(spark, location))


def unpack_archives(
    archives: DataFrame, least_share_bytes: int = MIN_SPLIT_BYTES
) -> DataFrame:
    """Extract the members of archives stored in a binary column."""
    archives = archives.selectExpr(
        "archive_name AS name", "content", "coalesce(length(content), 0) AS length"
    )
    split_bytes, has_large_archives = _compute_split_size(archives, least_share_bytes)
    small_archives = archives.where(F.col("length") <= split_bytes)
    members = _flat_map_rows(
        (
            repartition_by_size(small_archives, "length", "name")
            if has_few_splits(archives)
            else small_archives
        ),
        _unpack_whole_archive,
    )
    large_archives = archives.where(F.col("length") > split_bytes)
    return (
        members.union(_unpack_in_splits(large_archives, None, split_bytes))
        if has_large_archives
        else members
    )


def unpack_archive_files(
    files: FileListing, least_share_bytes: int = MIN_SPLIT_BYTES
) -> DataFrame:
    """Extract the members of ZIP files. Files larger than the split size are read one split at a time."""
    split_bytes, has_large_archives = _compute_split_size(
        files.entries, least_share_bytes
    )
    members = _flat_map_rows(
        files.read(
            files.entries.where(F.col("length") <= split_bytes), EXPANSION_FACTOR
        ),
        _unpack_whole_archive,
    )
    large_archives = files.entries.where(F.col("length") > split_bytes)
    return (
        members.union(_unpack_in_splits(large_archives, files.storage, split_bytes))
        if has_large_archives
        else members
    )


def members_to_documents(members: DataFrame, *extra_exprs: str) -> DataFrame:
    """Convert members to documents with id `<archive>!/<member>`, plus `extra_exprs`. Non-UTF-8 bodies become null.

    An unreadable archive becomes one document with a `source_error`, so that it is quarantined and counted.
    """
    return members.selectExpr(
        "concat(replace(replace(archive_name, '%', '%25'), '!', '%21'), '!/', member) AS doc_id",
        "try_validate_utf8(cast(content AS string)) AS body",
        f"if(status = 'ok', NULL, '{UNREADABLE_ARCHIVE}') AS source_error",
        *extra_exprs,
    )


def _compute_split_size(
    archives: DataFrame, least_share_bytes: int
) -> tuple[int, bool]:
    """Return the target compressed bytes per task, and whether any archive exceeds that size."""
    total_bytes, max_bytes = (
        size or 0 for size in archives.agg(F.sum("length"), F.max("length")).first()
    )
    bytes_per_core = math.ceil(
        total_bytes / archives.sparkSession.sparkContext.defaultParallelism
    )
    split_bytes = min(max(bytes_per_core, least_share_bytes), MOST_SHARE_BYTES)
    return split_bytes, max_bytes > split_bytes


def _unpack_in_splits(
    archives: DataFrame, storage: Storage | None, share_bytes: int
) -> DataFrame:
    splits = stash(
        _flat_map_rows(
            archives,
            partial(_split_archive, storage=storage, share_bytes=share_bytes),
            SPLIT_SCHEMA,
        )
    )
    num_partitions = max(splits.count(), 1)
    unreadable = stash(
        _flat_map_rows(
            splits.repartition(num_partitions),
            partial(_validate_split, storage=storage),
        ).distinct()
    )
    valid_splits = splits.join(
        unreadable.selectExpr("archive_name AS name"), "name", "left_anti"
    )
    return _flat_map_rows(
        valid_splits.repartition(num_partitions),
        partial(_unpack_split, storage=storage),
    ).union(unreadable)


def _flat_map_rows(
    df: DataFrame,
    func: Callable[[dict], Iterator[tuple]],
    schema: pa.Schema = MEMBER_SCHEMA,
) -> DataFrame:
    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            (result for row in iter_rows(batches) for result in func(row)), schema
        )

    return df.mapInArrow(flat_map_batches, from_arrow_schema(schema))


def _unpack_whole_archive(row: dict) -> Iterator[ArchiveMember]:
    try:
        archive = ZipFile(io.BytesIO(row["content"] or b""))
        entries = archive.infolist()
        if sum(entry.file_size for entry in entries) <= MOST_HELD_BYTES:
            contents = [archive.read(entry) for entry in entries]
        else:
            _verify_checksums(archive, entries)
            contents = map(archive.read, entries)
    except IN_MEMORY_ARCHIVE_ERRORS:
        yield _make_unreadable_member(row)
    else:
        for entry, content in zip(entries, contents):
            if _should_extract(archive, entry):
                yield row["name"], entry.filename, "ok", content


def _split_archive(
    row: dict, storage: Storage | None, share_bytes: int
) -> Iterator[tuple]:
    """Yield an archive's splits, or a single split with null entries if its central directory is unreadable."""
    content = row.get("content")
    file = (
        io.BufferedReader(storage.open()[0].open_input_file(row["path"]))
        if storage
        else io.BytesIO(content)
    )
    try:
        with file, ZipFile(file) as archive:
            entries = sorted(archive.infolist(), key=lambda entry: entry.header_offset)
        if not all(0 <= entry.header_offset < archive.start_dir for entry in entries):
            raise BadZipFile("An entry lies outside the archive.")
    except CORRUPT_ARCHIVE_ERRORS if storage else IN_MEMORY_ARCHIVE_ERRORS:
        yield row["name"], None, 0, 0, None, None
        return
    groups = [
        list(group)
        for _, group in groupby(
            entries, lambda entry: entry.header_offset // share_bytes
        )
    ]
    start_offsets = [group[0].header_offset for group in groups]
    for group, start, end in zip(
        groups, start_offsets, [*start_offsets[1:], archive.start_dir]
    ):
        entry_metadata = [
            (
                entry.orig_filename,
                _should_extract(archive, entry),
                *(getattr(entry, field) for field in ENTRY_NUMERIC_FIELDS),
            )
            for entry in group
        ]
        yield row["name"], row.get("path"), start, end, content and content[
            start:end
        ], entry_metadata


def _open_split(share: dict, storage: Storage | None) -> tuple[ZipFile, list[ZipInfo]]:
    """Open a split as an archive with an empty central directory, and return it with the entries to read."""
    content = share["content"]
    if storage:
        with storage.open()[0].open_input_file(share["path"]) as file:
            content = file.read_at(share["end"] - share["start"], share["start"])
    entries = [ZipInfo(metadata["filename"]) for metadata in share["entries"]]
    for entry, metadata in zip(entries, share["entries"]):
        for field in ENTRY_NUMERIC_FIELDS:
            setattr(entry, field, metadata[field])
        entry.header_offset -= share["start"]
    return ZipFile(io.BytesIO(content + EMPTY_CENTRAL_DIRECTORY)), entries


def _validate_split(share: dict, storage: Storage | None) -> Iterator[ArchiveMember]:
    if share["entries"] is None:
        yield _make_unreadable_member(share)
        return
    archive, entries = _open_split(share, storage)
    try:
        _verify_checksums(archive, entries)
    except IN_MEMORY_ARCHIVE_ERRORS:
        yield _make_unreadable_member(share)


def _unpack_split(share: dict, storage: Storage | None) -> Iterator[ArchiveMember]:
    archive, entries = _open_split(share, storage)
    for entry, metadata in zip(entries, share["entries"]):
        if metadata["counts"]:
            yield share["name"], entry.filename, "ok", archive.read(entry)


def _verify_checksums(archive: ZipFile, entries: list[ZipInfo]) -> None:
    """Read each entry to the end to trigger its CRC check, discarding the data."""
    for entry in entries:
        with archive.open(entry) as member:
            while member.read(BATCH_BYTES):
                pass


def _should_extract(archive: ZipFile, entry: ZipInfo) -> bool:
    return not entry.filename.endswith("/") and archive.getinfo(entry.filename) is entry


def _make_unreadable_member(row: dict) -> ArchiveMember:
    return row["name"], "", "unreadable", None
