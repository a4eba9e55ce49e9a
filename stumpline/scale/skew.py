"""Joins on skewed keys, where a few values, such as the placeholder player, may account for a large share of rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Mapping, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.scale.pruning import KeyProfile
from stumpline.scale.scratch import stash
from stumpline.scale.sizing import is_small

# Session config key for the maximum number of rows a task should process for a single key.
ROWS_PER_KEY_CONF = "spark.stumpline.rowsPerKey"
DEFAULT_ROWS_PER_KEY = 250_000
# Expected number of sampled rows for a key at that limit.
SAMPLED_ROWS_PER_KEY = 250
# No shuffle has enough partitions to benefit from more salts than this.
MAX_SALTS = 1_000_000

HotKeys = Mapping[Hashable, int]


def find_hot_keys(
    rows: DataFrame,
    key: str,
    add_key: Callable[[DataFrame], DataFrame] | None = None,
    profile: KeyProfile | None = None,
) -> HotKeys:
    """Map each value of `key` with too many rows for one task to the number of salts it needs.

    The result is estimated from a sample and only affects partitioning. If the key comes from a join, `add_key`
    applies that join to the sample only. Two keys per shuffle partition are enough: any further key has less than
    half an average partition's rows, so it cannot skew one. The scan is skipped if the `profile` of `key` shows that
    no value is hot.
    """
    if is_small(rows):
        return {}
    conf = rows.sparkSession.conf
    threshold, sample_threshold = _get_hot_key_thresholds(rows)
    if profile and profile.most_per_key <= threshold:
        return {}
    sample = _sample_of(rows, sample_threshold / threshold)
    keys = (add_key(sample) if add_key else sample).select(key).dropna()
    counts = (
        keys.groupBy(key)
        .agg(F.count("*").alias("seen"))
        .filter(F.col("seen") > sample_threshold)
    )
    top_keys = counts.orderBy(F.desc("seen")).limit(
        2 * int(conf.get("spark.sql.shuffle.partitions"))
    )
    return {
        value: min(math.ceil(count / sample_threshold), MAX_SALTS)
        for value, count in top_keys.collect()
    }


def estimated_rows(rows: DataFrame) -> int:
    """Estimate a table's row count. The sample is shared with hot key detection, so one scan serves both."""
    threshold, sample_threshold = _get_hot_key_thresholds(rows)
    return (
        _sample_of(rows, sample_threshold / threshold).count()
        * threshold
        // sample_threshold
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: HotKeys,
    how: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Inner or left join on `key`, salting hot and null keys across partitions (`num_partitions` of them, if given).

    The salt is a hash of the row, so partitioning is deterministic across task retries.
    """
    if not hot_keys and how == "inner":
        return repartition_and_join(rows, lookup, [key], how, num_partitions)
    salt = F.when(F.isnull(key), F.hash(*rows.columns)).otherwise(
        F.pmod(F.hash(*rows.columns), "_salts")
    )
    salted = (
        _with_salt_counts(rows, key, hot_keys).withColumn("_salt", salt).drop("_salts")
    )
    replicated = _with_salt_counts(lookup, key, hot_keys).withColumn(
        "_salt", F.expr("explode(sequence(0, _salts - 1))")
    )
    return repartition_and_join(
        salted, replicated.drop("_salts"), [key, "_salt"], how, num_partitions
    ).drop("_salt")


def repartition_and_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    how: str,
    num_partitions: int | None,
) -> DataFrame:
    """Join using `num_partitions` partitions, if given. AQE neither coalesces nor splits them, so no key may be hot."""
    if num_partitions:
        rows = rows.repartition(num_partitions, *join_keys)
        lookup = lookup.repartition(num_partitions, *join_keys)
    return rows.join(lookup, join_keys, how)


def splittable_join(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that AQE can split skewed partitions, even if `lookup` was itself grouped or joined by `join_keys`.

    AQE only splits joins that read both sides directly from a shuffle, and Spark would compute such a lookup inside
    the join's stage. The lookup is therefore materialized first, which also gives the planner its actual size.
    """
    return rows.join(
        lookup if is_small(lookup) else stash(lookup), list(join_keys), how
    )


def _get_hot_key_thresholds(rows: DataFrame) -> tuple[int, int]:
    """Return the row counts above which a key is hot, for the full table and for its sample."""
    threshold = int(
        rows.sparkSession.conf.get(ROWS_PER_KEY_CONF, str(DEFAULT_ROWS_PER_KEY))
    )
    return threshold, min(threshold, SAMPLED_ROWS_PER_KEY)


@lru_cache(maxsize=8)
def _sample_of(rows: DataFrame, fraction: float) -> DataFrame:
    """Return a cached sample so that a table's hot key searches share one scan. `id` is never hot and is dropped."""
    return stash(rows.drop("id").sample(fraction, seed=0))


def _with_salt_counts(rows: DataFrame, key: str, hot_keys: HotKeys) -> DataFrame:
    """Add `_salts`, the number of salt buckets for each row's key."""
    if not hot_keys:
        return rows.withColumn("_salts", F.lit(1))
    salt_counts = pa.table(
        {key: list(hot_keys), "_salts": pa.array(hot_keys.values(), pa.int32())}
    )
    return rows.join(
        F.broadcast(rows.sparkSession.createDataFrame(salt_counts)), key, "left"
    ).fillna(1, ["_salts"])
