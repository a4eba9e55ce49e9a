"""Exact deduplication by merging sorted runs of digests up a binomial tree, using only DataFrame functions.

Each input partition is pre-aggregated into a run with one entry per text. At each level, runs whose ids differ only
in their lowest base-`fan_in` digit are shuffled and merged, keeping the preferred document id for each text. This
bounds skew: even if one text makes up a third of the corpus, no merge sees more than `fan_in` entries for it. Each run
is partitioned across tasks by digest, so levels near the root still use the whole cluster.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stumpline.llm.frames import salted_join_groups, row_key, select_texts, exclude_keys
from stumpline.llm.key_filter import BloomFilter
from stumpline.scale.scratch import stash

# To guard against digest collisions, entries must also match on length and a second, independent hash.
DEDUP_KEYS = ["digest", "text_bytes", "text_hash"]

KeepStrategy = Literal["smallest", "largest"]


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def find_exact_duplicates(
    documents: DataFrame,
    keep: KeepStrategy = "smallest",
    fan_in: int = 8,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Flag exact duplicates, returning `doc_id`, `keep_id`, `group_size`, `kept` and `digest` for each row.

    Rows are duplicates if their full texts are identical; null is treated as empty. Exactly one row per text is kept,
    and `keep_id` is its id. The row with the smallest or largest id is chosen, with ties broken arbitrarily; a null id
    is chosen only if all ids in the group are null. Other columns are ignored. Empty input gives an empty result.

    Duplicates are verified byte for byte. If different texts collide on digest, length and second hash, the job raises
    a ValueError instead of dropping one of them.
    """
    marked = _mark_duplicates(documents, keep, fan_in, digest)
    return marked.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("digest"),
    )


def drop_exact_duplicates(
    documents: DataFrame, keep: KeepStrategy = "smallest", fan_in: int = 8
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, preserving all columns.

    Among rows with the same id and text, the one whose JSON representation sorts first is kept.
    """
    duplicates = _mark_duplicates(documents, keep, fan_in, sha256).filter("NOT kept")
    duplicates = stash(
        duplicates.selectExpr(
            "struct(doc_id, text_hash) AS key", "doc_id <=> keep_id AS tied"
        ).distinct()
    )
    deduplicated = exclude_keys(documents, row_key(), duplicates.select("key"))
    if duplicates.filter("tied").isEmpty():
        return deduplicated
    keyed = documents.select(F.struct("*").alias("row"), row_key().alias("key"))
    tied = keyed.join(duplicates.filter("tied"), "key", "left_semi")
    return deduplicated.union(
        tied.groupBy("key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def _mark_duplicates(
    documents: DataFrame,
    keep: KeepStrategy,
    fan_in: int,
    digest: Callable[[Column], Column],
) -> DataFrame:
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    texts = select_texts(documents)
    key_exprs = dict(
        zip(
            DEDUP_KEYS,
            [digest(F.col("text")), F.octet_length("text"), F.xxhash64("text")],
        )
    )
    row_id_exprs = {
        "run": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    # Materialize so that each row's `run` and `serial` stay stable across task retries.
    hashed = stash(texts.withColumns(key_exprs | row_id_exprs).drop("text"))

    rank = F.col("doc_id") if keep == "smallest" else F.bitwise_not("doc_id")
    sort_key = F.struct(
        F.isnull("doc_id").alias("nameless"), rank.alias("rank"), "doc_id", "serial"
    )
    entries = hashed.groupBy("run", *DEDUP_KEYS).agg(
        F.min(sort_key).alias("best"), F.count("*").alias("group_size")
    )
    max_run_id = hashed.agg(F.max("run")).first()[0] or 0
    while max_run_id > 0:
        entries = _merge_level(entries, fan_in)
        max_run_id = max_run_id // fan_in
    groups = stash(entries.drop("run"))

    _check_hash_collisions(texts, key_exprs, groups)
    return salted_join_groups(
        hashed.drop("run"), groups, DEDUP_KEYS, "group_size"
    ).withColumns(
        {
            "keep_id": F.col("best.doc_id"),
            "kept": F.col("serial") == F.col("best.serial"),
        }
    )


def _merge_level(entries: DataFrame, fan_in: int) -> DataFrame:
    """Merge every `fan_in` adjacent runs into one, keeping the top-ranked entry per text and summing group sizes."""
    rank_window = Window.partitionBy("run", *DEDUP_KEYS).orderBy("best")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        entries.withColumn("run", F.floor(F.col("run") / fan_in))
        .withColumns(
            {
                "place": F.row_number().over(rank_window),
                "group_size": F.sum("group_size").over(unbounded_window),
            }
        )
        .filter("place = 1")
        .drop("place")
    )


def _check_hash_collisions(
    texts: DataFrame, key_exprs: dict[str, Column], groups: DataFrame
) -> None:
    """Raise a ValueError if different texts share the same deduplication keys.

    Only texts that pass a Bloom filter of the duplicates are shuffled, each at most once per partition.
    """
    duplicate_filter = BloomFilter.of(
        groups.filter("group_size > 1"), F.col("text_hash")
    )
    distinct_texts = duplicate_filter.keep(
        texts.select("text"), key_exprs["text_hash"]
    ).distinct()
    collision = (
        distinct_texts.withColumns(key_exprs)
        .groupBy(*DEDUP_KEYS)
        .count()
        .filter("count > 1")
        .first()
    )
    if collision:
        raise ValueError(
            f"Different texts share the digest {collision.digest.hex()}; choose a stronger one."
        )
