"""Shared classifier utilities: fold assignment, bounded sampling of labelled texts, and the sigmoid function."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stumpline.llm.frames import select_texts

RANDOM_DRAW_RANGE = 1 << 53


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids match no fold."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(num_folds)).eqNullSafe(
        fold
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Deterministically sample at most `max_rows` documents, returning `text`, `label` and a pseudo-random `draw`.

    `labels` has `doc_id` and a `label` of 0 or 1; other rows are ignored. Conflicting labels resolve to 1. If several
    texts share an id, the last in sort order is kept.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("label").cast("int").alias("label"),
    )
    valid_labels = valid_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(RANDOM_DRAW_RANGE))
    # Downsample to about twice `max_rows` first, so the exact limit only receives a few rows from each task.
    num_ids = valid_labels.agg(F.approx_count_distinct("doc_id")).first()[0]
    candidates = valid_labels.filter(
        draw
        < min(
            RANDOM_DRAW_RANGE * (2 * max_rows + 100) // max(num_ids, 1),
            RANDOM_DRAW_RANGE,
        )
    )
    sampled_labels = (
        candidates.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(draw, "doc_id")
        .limit(max_rows)
    )
    return (
        select_texts(documents)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label", draw.alias("draw"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
