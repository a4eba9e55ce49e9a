"""Shared DataFrame helpers for selecting text, excluding rows, and joining and numbering skewed groups."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Generic, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stumpline.llm.key_filter import BloomFilter
from stumpline.scale.sizing import is_small

# Groups with fewer rows than this are not worth salting.
MIN_ROWS_PER_SALT = 100
MAX_SALT_BUCKETS = 1 << 20

Value = TypeVar("Value")


def text_or_empty(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and a non-null `text`, so other input columns cannot collide with internal ones."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def row_key() -> Column:
    """Build a composite key that distinguishes documents even when ids are null or duplicated.

    Rows with the same id and text get the same key.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def exclude_keys(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join `df` on `key` against the `key` column of `excluded_keys`, leaving the remaining rows unchanged.

    `excluded_keys` must be materialized. If it is too large to broadcast, a Bloom filter lets most rows bypass the
    join, so only possible matches are shuffled.
    """
    keyed = df.select(F.struct("*").alias("row"), key.alias("key"))
    if is_small(excluded_keys):
        return keyed.join(excluded_keys, "key", "left_anti").select("row.*")
    flagged = BloomFilter.of(excluded_keys, F.xxhash64("key")).flag(
        keyed, F.xxhash64("key"), "suspect"
    )
    false_positives = flagged.filter("suspect").join(excluded_keys, "key", "left_anti")
    return (
        flagged.filter("NOT suspect")
        .select("row.*")
        .union(false_positives.select("row.*"))
    )


def salted_join_groups(
    df: DataFrame,
    groups: DataFrame,
    join_keys: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to its group, salting skewed keys to spread their rows across tasks.

    `groups` must be materialized, with one row per key and that key's row count in `count_col`. A group is salted if it
    exceeds half the average partition size. That limits skewed keys to fewer than two per partition, so they are safe
    to broadcast.
    """
    total_rows = groups.agg(F.sum(count_col)).first()[0] or 0
    rows_per_salt = max(
        total_rows // (2 * get_shuffle_partitions(df)) + 1, MIN_ROWS_PER_SALT
    )
    num_salts = F.greatest(F.ceil(F.col(count_col) / rows_per_salt), F.lit(1))
    skewed_keys = groups.filter(F.col(count_col) > rows_per_salt).select(
        *join_keys, num_salts.alias("_salts")
    )
    salt = F.coalesce(F.pmod(F.xxhash64(*df.columns), "_salts"), F.lit(0))
    salted = df.join(F.broadcast(skewed_keys), list(join_keys), "left").withColumn(
        "_salt", salt
    )
    replicated_groups = groups.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated_groups, [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def with_random_positions(
    df: DataFrame,
    group_col: str,
    max_groups: int,
    hash_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a zero-based row number within each group, in a pseudorandom order determined by `hash_cols`.

    Intended for a few very large groups; `df` must be materialized. Rows are bucketed by the leading bits of their
    hash. Buckets are numbered in parallel, then offset by the cumulative size of the preceding buckets. There are at
    most `MAX_SALT_BUCKETS` buckets, and the bucket count does not affect the result.
    """
    num_buckets = max(
        min(4 * get_shuffle_partitions(df), MAX_SALT_BUCKETS // max_groups), 2
    )
    hashed = df.withColumn("_draw", F.xxhash64(*hash_cols))
    bucketed = hashed.withColumn(
        "_lane", F.shiftright("_draw", 65 - num_buckets.bit_length())
    )
    cumulative_window = Window.partitionBy(group_col).orderBy("_lane")
    offsets = bucketed.groupBy(group_col, "_lane").agg(
        (F.sum(F.count("*")).over(cumulative_window) - F.count("*")).alias("_shift")
    )
    bucket_row_number = F.row_number().over(
        Window.partitionBy(group_col, "_lane").orderBy("_draw", *hash_cols)
    )
    return (
        bucketed.withColumn(output_col, bucket_row_number)
        .join(F.broadcast(offsets), [group_col, "_lane"])
        .select(
            *df.columns, (F.col("_shift") + F.col(output_col) - 1).alias(output_col)
        )
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class WorkerSingleton(Generic[Value]):
    """A value built lazily from broadcast arguments, once per Python worker, and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Value], *arguments: object
    ):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Value:
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]
