"""Shared sources, sinks and query start-up for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stumpline.functions.scoring import sum_columns
from stumpline.model import TABLE_SCHEMAS
from stumpline.scale.pruning import prune_by_key_ranges
from stumpline.scale.scratch import stash
from stumpline.sources.datasets import UPDATES_SCHEMA
from stumpline.sources.table_folder import WRITTEN_IN, TableFolder

STREAM_SCHEMAS = {"updates": UPDATES_SCHEMA, **TABLE_SCHEMAS}
LAST_BATCH = "last_batch"
CHANGES = "changes"
BATCHES_BETWEEN_COMPACTIONS = 32


def read_file_stream(
    spark: SparkSession, kind: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in `folder` as a stream of 'updates', 'deliveries' or 'wickets'."""
    reader = spark.readStream.schema(STREAM_SCHEMAS[kind]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def start(
    stream_df: DataFrame,
    location: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query with the trigger interval `every`, such as '1 minute'; if unset, process available data and stop."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{location}/_progress").start()


def is_replay(output: TableFolder, batch_id: int) -> bool:
    """Return whether the batch was already published by a run that stopped before Spark could checkpoint it."""
    return batch_id <= output.notes.get(LAST_BATCH, -1)


def find_compaction_start(versions: Sequence[int], base_version: int = 0) -> int | None:
    """Return the version after which a table's parts should be compacted into one, or None if no compaction is due.

    Compaction is due when more than `BATCHES_BETWEEN_COMPACTIONS` consecutive parts cover a similar number of versions.
    Parts are merged in tiers, so over n batches both the rewrites per row and the number of parts grow as O(log n).
    """
    boundaries = [
        base_version,
        *(version for version in versions if version > base_version),
    ]
    spans = [upper - lower for lower, upper in pairwise(boundaries)]
    windows = zip(boundaries, spans, spans[BATCHES_BETWEEN_COMPACTIONS:])
    return next(
        (
            boundary
            for boundary, first_span, last_span in windows
            if first_span < 2 * last_span
        ),
        None,
    )


class KeyedSink:
    """An upsert sink with one row per key, stored as a per-batch changelog that is periodically compacted."""

    def __init__(self, spark: SparkSession, location: str, keys: Sequence[str]):
        self._folder = TableFolder(spark, location)
        self._keys = list(keys)

    @property
    def exists(self) -> bool:
        return CHANGES in self._folder

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered by `keys_df`, which holds a prefix of the key columns."""
        changes_df = self.changes()
        if keys_df is not None:
            join_key = F.struct(*keys_df.columns).alias("_wanted")
            leading_key = self._keys[0]
            pruned_df = prune_by_key_ranges(
                changes_df, leading_key, keys_df.select(leading_key)
            ).select("*", join_key)
            changes_df = pruned_df.join(
                keys_df.select(join_key), "_wanted", "left_semi"
            ).drop("_wanted")
        return self._latest(changes_df).drop("batch_id")

    def snapshot(self, keys_df: DataFrame) -> DataFrame:
        """Materialize the result of `read`, so that several steps can reuse it without rescanning the changelog."""
        return stash(self.read(keys_df))

    def changes(self) -> DataFrame:
        """Return the changelog: the published rows, each with its `batch_id`."""
        return self._folder.read(CHANGES)

    def changed_by(self, batch_id: int) -> DataFrame:
        """Return the rows changed by `batch_id`, which must be the most recently published batch."""
        return (
            self._written_after(self._folder.version - 1)
            .filter(F.col("batch_id") == batch_id)
            .drop("batch_id")
        )

    def write(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert the rows changed by a batch, unless that batch has already been published."""
        folder = self._folder
        if is_replay(folder, batch_id):
            # Spark only saves a batch's state when its rows are consumed, so run a no-op write.
            updates_df.write.format("noop").mode("append").save()
            return
        changes_df = updates_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        compaction_start = find_compaction_start(
            [*folder.versions(CHANGES), folder.version + 1]
        )
        if compaction_start is not None:
            changes_df = self._latest(
                changes_df.unionByName(self._written_after(compaction_start))
            )
        sorted_df = changes_df.sortWithinPartitions(self._keys)
        folder.publish(
            append={CHANGES: sorted_df},
            append_to_version=compaction_start,
            notes={LAST_BATCH: batch_id},
        )

    def add(self, deltas_df: DataFrame, batch_id: int) -> None:
        """Add the values in `deltas_df` to the current values for their keys, and upsert the totals with `write`."""
        if self.exists:
            deltas_df = stash(deltas_df)
            deltas_df = deltas_df.unionByName(self.read(deltas_df.select(self._keys)))
        self.write(
            deltas_df.groupBy(self._keys).agg(
                *sum_columns(*deltas_df.drop(*self._keys).columns)
            ),
            batch_id,
        )

    def _written_after(self, version: int) -> DataFrame:
        return (
            self._folder.read(CHANGES, with_version=True)
            .filter(F.col(WRITTEN_IN) > version)
            .drop(WRITTEN_IN)
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        agg_exprs = [
            F.max_by(name, "batch_id").alias(name)
            for name in changes_df.columns
            if name not in self._keys
        ]
        return changes_df.groupBy(self._keys).agg(*agg_exprs)
