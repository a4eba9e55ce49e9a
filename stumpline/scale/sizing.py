"""Cheap size checks and partitioning helpers that balance small, large or skewed inputs across tasks."""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stumpline.session import with_settings

# Session config key for the target number of rows per task when sorting or grouping a large table.
ROWS_PER_TASK_CONF = "spark.stumpline.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000
# Approximate sizes of a shuffled row of a few ids and of a full delivery row on disk.
SHUFFLED_ROW_BYTES = 8
STORED_ROW_BYTES = 16


def is_small(df: DataFrame) -> bool:
    """Return whether the total input size of `df` is within the session's broadcast threshold.

    No key in such data can overload a task, so it needs no skew handling. Inputs of unknown size
    are treated as large.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    return (
        sum(
            int(inputs.apply(i).computeStats().sizeInBytes())
            for i in range(inputs.size())
        )
        <= threshold
    )


def estimate_num_tasks(table: DataFrame, row_count: int | None = None) -> int:
    """Estimate the number of tasks for a stored table, at least one per core. Parquet footers supply the row count.

    Counting a streaming micro-batch requires a full scan, so pass `row_count` if it is known.
    """
    row_count = table.count() if row_count is None else row_count
    return max(
        table.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / _get_rows_per_task(table)),
    )


def scale_tasks_for(
    table: DataFrame, count: Callable[[DataFrame], int] | None = None
) -> AbstractContextManager[None]:
    """Return a context manager that scales the number of tasks, rather than their size, with `table`.

    Spark sizes tasks by compressed bytes and caps the partition count. Ids take ten times as much space in memory,
    so every sort on them would spill. Session settings that already specify smaller tasks are preserved.
    `count` is an optional function that returns the row count without an extra scan.
    """
    spark = table.sparkSession
    if is_small(table):
        return with_settings(spark, {})
    rows_per_task = _get_rows_per_task(table)
    limits = {
        "spark.sql.files.maxPartitionBytes": rows_per_task * STORED_ROW_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": rows_per_task
        * SHUFFLED_ROW_BYTES,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": rows_per_task
        * SHUFFLED_ROW_BYTES,
    }
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    sizes = {
        key: str(min(parse_bytes(spark.conf.get(key)), limit))
        for key, limit in limits.items()
    }
    required_tasks = estimate_num_tasks(table, count(table) if count else None)
    num_partitions = max(
        spark._jsparkSession.sessionState().conf().numShufflePartitions(),
        required_tasks,
    )
    return with_settings(
        spark,
        {
            **sizes,
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                num_partitions
            ),
        },
    )


def has_few_splits(df: DataFrame) -> bool:
    """Return whether scanning `df` would leave at least half of the cores idle."""
    return (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few input splits to keep the cluster busy. Large scans are not shuffled."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if has_few_splits(df)
        else df
    )


def repartition_by_size(
    df: DataFrame, size_col: str, name_col: str, least_tasks: int = 0
) -> DataFrame:
    """Distribute unevenly sized rows round-robin, largest first, over one partition per core (at least `least_tasks`)."""
    num_partitions = max(df.sparkSession.sparkContext.defaultParallelism, least_tasks)
    row_index = F.monotonically_increasing_id() + F.hash(F.spark_partition_id())
    assigned = df.sortWithinPartitions(F.desc(size_col), name_col).withColumn(
        "_task", F.pmod(row_index, F.lit(num_partitions)).cast("int")
    )
    return assigned.repartitionById(num_partitions, "_task").drop("_task")


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition compute-heavy rows by `keys`, preventing Spark from coalescing a small shuffle into one task."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores, *keys) if is_small(df) else df.repartition(*keys)


def _get_rows_per_task(table: DataFrame) -> int:
    return int(
        table.sparkSession.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK))
    )
