"""A multiple-instance quality classifier that treats each document as a bag of passages.

Labels are at the document level. Gated attention learns which passages determine them, so a low-quality section is
not averaged out by the good text around it, and the attention weights identify that section.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    split_batches_by_bytes,
)
from stumpline.llm.attention import Weights, forward, train
from stumpline.llm.frames import select_texts
from stumpline.llm.passages import NUM_FEATURES, NUM_SURFACE_FEATURES, encode_passages
from stumpline.llm.training import sample_labelled_documents, sigmoid
from stumpline.scale.scratch import stash

# Prevents standardisation from amplifying features with near-zero variance in the sample.
MIN_FEATURE_SCALE = 0.1
EXAMPLES_SCHEMA = "draw long, label int, passages long, features binary"


@dataclass(frozen=True)
class QualityModel:
    """Network weights and the mean (`centre`) and scale (`spread`) of its input: a few thousand parameters in all."""

    weights: Weights
    centre: np.ndarray
    spread: np.ndarray
    passage_words: int


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    passage_words: int = 64,
    max_training_rows: int = 8_000,
    max_training_passages: int = 65_536,
) -> QualityModel:
    """Train on a random sample of the documents labelled 0 or 1 in `labels`. Text is the only model input.

    The sample is capped at `max_training_rows` whole documents and `max_training_passages` passages in total. Each
    passage takes under 500 bytes. With no labels, every score is 0.5.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            features, offsets = encode_passages(batch["text"], passage_words)
            packed = to_binary_array(features.ravel(), NUM_FEATURES * offsets)
            columns = [batch["draw"], batch["label"], np.diff(offsets), packed]
            yield pa.record_batch(columns, ["draw", "label", "passages", "features"])

    sample = sample_labelled_documents(documents, labels, max_training_rows).mapInArrow(
        encode_batches, EXAMPLES_SCHEMA
    )
    sample = stash(sample.filter(F.col("passages") <= max_training_passages))
    sizes = sample.select("draw", "passages").toArrow().sort_by("draw")
    selected_keys = sizes["draw"].to_numpy()[
        np.cumsum(sizes["passages"].to_numpy()) <= max_training_passages
    ]
    examples = (
        sample.filter(F.col("draw") <= int(selected_keys.max(initial=-1)))
        .toArrow()
        .sort_by("draw")
    )

    features = np.frombuffer(
        b"".join(examples["features"].to_pylist()), np.float32
    ).reshape(-1, NUM_FEATURES)
    mean = np.zeros(NUM_FEATURES, np.float32)
    scale = np.ones(NUM_FEATURES, np.float32)
    if len(features):
        mean = features.mean(axis=0)
        # Leave the small vocabulary features unscaled so they matter only when supported by many labels.
        scale[:NUM_SURFACE_FEATURES] = np.maximum(
            features[:, :NUM_SURFACE_FEATURES].std(axis=0), MIN_FEATURE_SCALE
        )
    offsets = lengths_to_offsets(examples["passages"].to_numpy())
    weights = train((features - mean) / scale, offsets, examples["label"].to_numpy())
    return QualityModel(weights, mean, scale, passage_words)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id`, a `score` from 0 to 1, and its `attention` weights in passage order.

    Long texts are not truncated, and null or blank text is one empty passage. Every row is scored, including duplicates
    and rows with a null id. Other columns are ignored, empty input gives empty output, and no shuffle is needed.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            features, offsets = encode_passages(batch["text"], model.passage_words)
            outputs = forward(
                model.weights, (features - model.centre) / model.spread, offsets
            )
            columns = [
                batch["doc_id"],
                sigmoid(outputs.logits),
                to_list_array(outputs.attention, offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "score", "attention"])

    return select_texts(documents).mapInArrow(
        score_batches, "doc_id long, score double, attention array<double>"
    )
