"""Sequence packing by power-of-two decomposition, with no padding and no sequences that span documents.

A document of 2,600 tokens becomes sequences of 2048, 512, 32 and 8. Sequences are bucketed by length, and each
training batch comes from a single bucket. See Pouransari et al., "Dataset Decomposition" (2024).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    split_batches_by_bytes,
)
from stumpline.llm.frames import WorkerSingleton, select_texts, with_random_positions
from stumpline.llm.tokenizing import TextEncoder, WordEncoder, read_tokenizer_definition
from stumpline.scale.scratch import stash

BYTES_PER_BATCH = 8 << 20


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_length: int = 2048,
    word_by_word: bool = False,
) -> DataFrame:
    """Return one row per training sequence. See `split_into_power_of_two_chunks` and `bucket_by_length` for columns."""
    return bucket_by_length(
        split_into_power_of_two_chunks(
            documents, tokenizer_path, eos_token_id, max_length, word_by_word
        )
    )


def split_into_power_of_two_chunks(
    documents: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_length: int = 2048,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and split it into power-of-two chunks, longest first.

    Returns `doc_id`, `start` (the chunk's token offset in the document), `length`, `doc_tokens` and `ids` (token ids
    as little-endian uint32). `word_by_word` selects the faster `WordEncoder`.

    Null or empty text yields one chunk holding only the EOS token. Long texts are not truncated. Every row is packed,
    including duplicates and rows with a null id. Other columns are ignored, and empty input gives empty output.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    encoder_type = WordEncoder if word_by_word else TextEncoder
    encoder = WorkerSingleton(
        documents.sparkSession, encoder_type, read_tokenizer_definition(tokenizer_path)
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, BYTES_PER_BATCH):
            encoded = encoder.get().encode(batch["text"])
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            token_ids = np.insert(
                encoded.values.to_numpy(), offsets[1:], eos_token_id
            ).astype("<u4", copy=False)
            doc_tokens = np.diff(offsets) + 1
            doc_indices, lengths = _decompose_lengths(doc_tokens, max_length)
            chunk_offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": chunk_offsets[:-1]
                    - lengths_to_offsets(doc_tokens)[doc_indices],
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": to_binary_array(token_ids, chunk_offsets),
                }
            )

    return select_texts(documents).mapInArrow(
        chunk_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def bucket_by_length(chunks: DataFrame, tokens_per_batch: int = 1 << 19) -> DataFrame:
    """Bucket chunks by length, treating each as one training sequence and preserving its columns.

    Adds `sequence_id` (contiguous from 0, longest bucket first), `offset` (always 0, as a chunk fills its sequence)
    and `batch` (numbered within the bucket). Each bucket is shuffled deterministically, and every batch except its
    last holds `tokens_per_batch` tokens.
    """
    chunks = stash(chunks)
    sizes = dict(chunks.groupBy("length").count().collect())
    bucket_offset = sum(
        (
            F.when(F.col("length") < length, F.lit(size).cast("long")).otherwise(0)
            for length, size in sizes.items()
        ),
        F.lit(0),
    )
    shuffled = with_random_positions(
        chunks, "length", max(len(sizes), 1), chunks.columns, "position"
    )
    return shuffled.select(
        *chunks.columns,
        (F.col("position") + bucket_offset).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        F.expr(f"position * length div {int(tokens_per_batch)}").alias("batch"),
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write Parquet partitioned by length, with each file in training order. Fails if `path` exists."""
    sequences.sortWithinPartitions("length", "sequence_id").write.partitionBy(
        "length"
    ).parquet(path)


def _decompose_lengths(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's document index and length: `max_length` chunks, then one per set bit of the remainder."""
    lengths = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // lengths
    counts[:, 1:] &= 1
    doc_indices = np.repeat(np.arange(len(doc_lengths)), counts.sum(axis=1))
    return doc_indices, np.repeat(np.tile(lengths, len(doc_lengths)), counts.ravel())
