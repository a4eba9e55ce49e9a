"""Pruning that limits scans and shuffles of a large table to the rows that may match a batch of keys."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from stumpline.scale.scratch import stash
from stumpline.scale.sizing import is_small

MAX_RANGES = 32
# Integer keys are counted in buckets of this many consecutive values. Must be a power of two.
KEY_SPAN = 64
MAX_KEY = 2**63 - 1
# Maximum number of 64-bit words, one per row, in the bitmap that `split_by_candidate_keys` broadcasts.
SIEVE_WORDS = 1 << 19


class KeyProfile(NamedTuple):
    """Key column statistics: ranges covering the non-null values, a null flag, row count and key frequency bound."""

    ranges: tuple[tuple[Any, Any], ...]
    has_null: bool
    rows: int
    most_per_key: int


def profile_keys(rows: DataFrame, *columns: str) -> dict[str, KeyProfile]:
    """Profile all `columns` in a single pass, collecting only a few ranges per column to the driver."""
    if not columns:
        return {}
    integer_cols = [
        name for name in columns if isinstance(rows.schema[name].dataType, IntegralType)
    ]
    grouped_by = F.coalesce(
        *(F.when(F.grouping(name) == 0, F.lit(name)) for name in columns)
    )
    partition_stats = (
        rows.withColumns(
            {name: F.col(name).bitwiseAND(-KEY_SPAN) for name in integer_cols}
        )
        .groupingSets([[name] for name in columns], *columns)
        .agg(grouped_by.alias("column"), F.count("*").alias("rows"))
        .repartitionByRange(MAX_RANGES * len(columns), *columns)
        .groupBy("column", F.spark_partition_id(), *map(F.isnull, columns))
        .agg(
            F.struct(*(F.min(name).alias(name) for name in columns)).alias("low"),
            F.struct(*(F.max(name).alias(name) for name in columns)).alias("high"),
            F.sum("rows").alias("rows"),
            F.max("rows").alias("most"),
        )
        .collect()
    )
    return {
        name: _build_key_profile(
            name,
            [part for part in partition_stats if part.column == name],
            name in integer_cols,
        )
        for name in columns
    }


def prune_by_key_ranges(
    table: DataFrame, column: str, keys: DataFrame | KeyProfile, reach: int = 0
) -> DataFrame:
    """Return a superset of the rows whose `column` matches a value in the single-column `keys`, including null.

    A few range predicates are pushed down to the scan. If a Parquet table is sorted by `column`, as exports and
    stream-maintained tables are, pages outside those ranges are skipped. `reach` extends each numeric key to cover
    that many subsequent values. Pass a `KeyProfile` to avoid rescanning the keys.
    """
    if is_small(table):
        return table
    profile = (
        keys
        if isinstance(keys, KeyProfile)
        else profile_keys(keys.toDF("key"), "key")["key"]
    )
    ranges = [
        (low, min(high + reach, MAX_KEY) if reach else high)
        for low, high in profile.ranges
    ]
    predicates = [F.col(column).between(low, high) for low, high in ranges]
    return table.filter(
        reduce(or_, predicates, F.isnull(column) if profile.has_null else F.lit(False))
    )


def split_by_candidate_keys(
    rows: DataFrame, columns: Iterable[str], keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into candidate matches and definite non-matches.

    A row is a candidate if any of `columns` may contain a value from the single-column `keys`. As in a Bloom filter,
    the keys are hashed into a bounded bitmap, so false positives increase with the number of keys and the candidates
    still need an exact join.
    """
    columns = list(columns)
    key_type = rows.schema[columns[0]].dataType

    def get_word_and_mask(column: str) -> tuple[Column, Column]:
        hashed = F.xxhash64(F.col(column).try_cast(key_type))
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), hashed.bitwiseAND(63).cast("int")
        )
        return F.pmod(F.shiftright(hashed, 6), F.lit(SIEVE_WORDS)), mask

    word_index, mask = get_word_and_mask(keys.columns[0])
    bitmap = stash(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    flagged = rows.withColumn("_hit", F.lit(False))
    for word_index, mask in map(get_word_and_mask, columns):
        is_candidate = F.col("_hit") | (
            F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) != 0
        )
        flagged = flagged.join(
            F.broadcast(bitmap), word_index == F.col("_word"), "left"
        )
        flagged = flagged.select(*rows.columns, is_candidate.alias("_hit"))
    return flagged.filter("_hit").drop("_hit"), flagged.filter("NOT _hit").drop("_hit")


def _build_key_profile(column: str, parts: list[Row], is_bucketed: bool) -> KeyProfile:
    """Build a profile from per-partition statistics, merging adjacent bucket ranges to make filtering cheaper."""
    non_null_parts = [part for part in parts if part.low[column] is not None]
    ranges = []
    for low, high in sorted(
        (part.low[column], part.high[column]) for part in non_null_parts
    ):
        if is_bucketed:
            high += KEY_SPAN - 1
            if ranges and ranges[-1][1] + 1 == low:
                low, _ = ranges.pop()
        ranges.append((low, high))
    return KeyProfile(
        ranges=tuple(ranges),
        has_null=len(non_null_parts) < len(parts),
        rows=sum(part.rows for part in parts),
        most_per_key=max((part.most for part in non_null_parts), default=0),
    )
