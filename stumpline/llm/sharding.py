"""Sharding as vector bin packing: balances bytes, tokens and rows jointly while co-locating duplicate texts.

Each group is greedily assigned to the shard whose remaining capacity has the highest dot product with its load. See
Panigrahy et al., "Heuristics for Vector Bin Packing" (2011). The heuristic is sequential, so the few heavy groups are
assigned first. The rest are hashed into lanes that fill their share of the remaining capacity in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stumpline.llm.arrays import split_batches_by_bytes
from stumpline.llm.frames import (
    salted_join_groups,
    text_or_empty,
    with_random_positions,
)
from stumpline.llm.words import Words
from stumpline.scale.scratch import stash

BYTES_PER_ROW = 16
LOAD_COLUMNS = ["bytes", "tokens", "rows"]
GROUP_KEYS = ["digest", "part"]
ASSIGNMENT_SCHEMA = "digest binary, part long, rows long, shard int"
# A group is heavy if it exceeds 1 / HEAVY_SHARES of any total load, so at most 3 * HEAVY_SHARES groups are heavy.
HEAVY_SHARES = 8192
# Assign a group while the shards still have capacity for this multiple of its excess over the smallest load.
HEADROOM = 10


def shard_documents(
    documents: DataFrame,
    num_shards: int,
    carry: Sequence[Column | str] = (),
    token_count: Column | None = None,
    groups_per_lane: int = 8192,
) -> DataFrame:
    """Assign each document to a shard and a slot within it, keeping shard sizes nearly equal.

    Returns `doc_id`, `size`, `tokens`, `shard`, `slot` and any `carry` columns as the struct `carried`. The size is the
    text's UTF-8 length plus 16 bytes. `token_count` defaults to the word count. Slots are contiguous from 0, in random
    order. Duplicate texts share a shard unless their total size exceeds the mean shard size, in which case they are
    distributed evenly. The result is independent of the input partitioning.

    Null text is treated as empty. A single text larger than the mean shard size is not split. Every row gets a slot,
    including duplicates and rows with a null id. Columns not in `carry` are ignored. Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    text = text_or_empty()
    df = stash(
        documents.select(
            "doc_id",
            F.unhex(F.sha2(text, 256)).alias("digest"),
            (F.octet_length(text).cast("long") + BYTES_PER_ROW).alias("size"),
            F.coalesce(
                _word_count(text) if token_count is None else token_count, F.lit(0)
            )
            .cast("long")
            .alias("tokens"),
            *([F.struct(*carry).alias("carried")] if carry else []),
        )
    )
    totals = [total or 0 for total in df.agg(*_load_aggregates()).first()]
    df, groups = _group_rows(df, num_shards, totals[0] / num_shards)
    assignments = stash(
        _assign_groups_to_shards(
            groups,
            np.maximum(totals, 1),
            num_shards,
            max(groups_per_lane, 64 * num_shards),
        )
    )
    assigned_df = stash(
        salted_join_groups(df, assignments, GROUP_KEYS, "rows").drop("part", "rows")
    )
    numbered_df = with_random_positions(
        assigned_df, "shard", num_shards, ["doc_id", "digest"], "slot"
    )
    return numbered_df.select(
        "doc_id", "size", "tokens", "shard", "slot", *(["carried"] if carry else [])
    )


def write_shards(documents: DataFrame, output_dir: str, num_shards: int) -> None:
    """Write each shard as one Parquet file of `slot` and `document`, sorted by slot. Fails if `output_dir` exists."""
    sharded_df = shard_documents(documents, num_shards, carry=["*"]).selectExpr(
        "shard", "slot", "carried AS document"
    )
    sharded_df.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(output_dir)


def assign_shards(loads: np.ndarray, capacity: np.ndarray, seed: int) -> np.ndarray:
    """Return the shard for each row of `loads`, given each shard's `capacity` in the same units (bytes in column 0).

    The largest loads are assigned first. The rest follow in a random order that ends with the smallest, because a shard
    that is short of rows can only catch up on bytes while large and small loads are interleaved. A load goes to a shard
    with enough free bytes, falling back to the one with the highest fraction free. Ties are broken randomly, weighted
    by capacity, so that parallel lanes do not all favour the same shard.
    """
    rng = np.random.default_rng(seed)
    shard_order = np.argsort(rng.exponential(size=len(capacity)) / capacity[:, 0])
    capacity = capacity[shard_order]
    priority = (
        HEADROOM
        * (loads - loads.min(axis=0, initial=np.inf)).max(axis=1)
        / capacity.mean()
    )
    priority += rng.random(len(loads)) * np.maximum(1 - priority, 0)
    remaining = capacity.copy()
    shard_ids = np.zeros(len(loads), np.int32)
    for index in np.argsort(-priority, kind="stable"):
        load = loads[index]
        fits = remaining[:, 0] >= load[0]
        best = np.argmax(
            np.where(fits, remaining @ load, -np.inf)
            if fits.any()
            else remaining[:, 0] / capacity[:, 0]
        )
        remaining[best] -= load
        shard_ids[index] = shard_order[best]
    return shard_ids


def _load_aggregates() -> list[Column]:
    return [
        F.sum("size").alias("bytes"),
        F.sum("tokens").alias("tokens"),
        F.count("*").alias("rows"),
    ]


def _group_rows(
    df: DataFrame, num_shards: int, mean_shard_bytes: float
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a `part` column added, and the aggregated loads per digest and part.

    A text is split into parts only if its duplicates exceed the mean shard size. There are fewer such texts than shards.
    """
    default_part = F.lit(0).cast("long")
    groups = stash(
        df.groupBy("digest").agg(*_load_aggregates()).withColumn("part", default_part)
    )
    is_oversized = (F.col("bytes") > mean_shard_bytes) & (F.col("rows") > 1)
    digests = [row.digest for row in groups.filter(is_oversized).collect()]
    if not digests:
        return df.withColumn("part", default_part), groups
    is_split = F.col("digest").isin(digests)
    numbered_df = with_random_positions(
        df.filter(is_split), "digest", len(digests), ["doc_id"], "part"
    )
    split_df = stash(numbered_df.withColumn("part", F.col("part") % num_shards))
    return (
        df.filter(~is_split).withColumn("part", default_part).unionByName(split_df),
        groups.filter(~is_oversized).unionByName(
            split_df.groupBy(*GROUP_KEYS).agg(*_load_aggregates())
        ),
    )


def _assign_groups_to_shards(
    groups: DataFrame, totals: np.ndarray, num_shards: int, groups_per_lane: int
) -> DataFrame:
    """Return one `ASSIGNMENT_SCHEMA` row per group. Loads are normalized by their totals to weight all three equally."""

    def normalize_loads(table: pa.Table) -> np.ndarray:
        return (
            np.column_stack([table[column].to_numpy() for column in LOAD_COLUMNS])
            / totals
        )

    def with_shards(table: pa.Table, shard_ids: np.ndarray) -> pa.Table:
        return pa.table(
            [*table.select([*GROUP_KEYS, "rows"]).columns, shard_ids],
            [*GROUP_KEYS, "rows", "shard"],
        )

    is_heavy = (
        F.greatest(
            *(F.col(column) / int(total) for column, total in zip(LOAD_COLUMNS, totals))
        )
        > 1 / HEAVY_SHARES
    )
    sort_keys = [(name, "ascending") for name in GROUP_KEYS]
    heavy_groups = groups.filter(is_heavy).toArrow().sort_by(sort_keys)
    capacity = np.full((num_shards, len(LOAD_COLUMNS)), 1 / num_shards)
    heavy_shards = assign_shards(normalize_loads(heavy_groups), capacity, seed=0)
    np.subtract.at(capacity, heavy_shards, normalize_loads(heavy_groups))
    capacity = np.maximum(capacity, np.finfo(float).eps)
    capacity /= capacity.sum(axis=0)

    def assign_lane_groups(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by(sort_keys)
        loads = normalize_loads(lane)
        return with_shards(
            lane,
            assign_shards(
                loads, capacity * loads.sum(axis=0), seed=lane["lane"][0].as_py()
            ),
        )

    num_lanes = max(math.ceil(groups.count() / groups_per_lane), 1)
    light_groups = groups.filter(~is_heavy).withColumn(
        "lane", F.pmod(F.xxhash64(*GROUP_KEYS), F.lit(num_lanes))
    )
    heavy_assignments = groups.sparkSession.createDataFrame(
        with_shards(heavy_groups, heavy_shards), ASSIGNMENT_SCHEMA
    )
    return (
        light_groups.groupBy("lane")
        .applyInArrow(assign_lane_groups, ASSIGNMENT_SCHEMA)
        .union(heavy_assignments)
    )


def _word_count(text: Column) -> Column:
    @F.arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([Words.of(batch["text"]).counts for batch in batches])
        )

    return count_words(text)
