"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

Each window of a benchmark item is a set of shingles. A document that contains the window contains all of its
shingles, so with shingles ordered by ascending corpus frequency, only a prefix of length one needs to be joined.
Length and position filters then prune most candidate pairs, and an exact word comparison verifies the rest. See Xiao
et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).

The corpus is scanned twice and never shuffled. The benchmark can be any size, because only a fixed-size Bloom filter
is broadcast to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stumpline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    split_batches_by_bytes,
    ranges,
    count_keys,
)
from stumpline.llm.frames import (
    salted_join_groups,
    row_key,
    text_or_empty,
    exclude_keys,
)
from stumpline.llm.key_filter import BloomFilter, may_contain
from stumpline.llm.words import Words, build_normalization_table
from stumpline.scale.scratch import stash

# All non-alphanumeric ASCII characters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
NORMALIZATION_TABLE = build_normalization_table(SEPARATORS)
SHINGLE_WORDS = 4
PROBES_SCHEMA = (
    "key struct<doc_id long, text_hash long>, n_words long, "
    "probes array<struct<shingle long, position long, context_start long, context string>>"
)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Find where each document matches `window_words` consecutive words of a benchmark item (`item_id`, `text`).

    Text is split into words on ASCII punctuation, control characters and whitespace, and A-Z is lowercased. An item
    shorter than `window_words` forms a single window, and an item with no words forms none. Returns `doc_id`,
    `n_words`, `n_hit` (words covered by any occurrence), `occurrences` (sorted `start` and `length`, in words), sorted
    `item_ids`, and `contaminated`.

    Null text is treated as empty, and long texts are not truncated. Each row is evaluated on its own text, including
    duplicate rows and rows with a null or non-unique id. Duplicate items count once; an item with a null id still
    matches but is omitted from `item_ids`. Other columns are ignored. Empty `documents` gives an empty result, and an
    empty benchmark marks every document as clean.
    """
    word_counts, matches = _find_benchmark_matches(documents, benchmark, window_words)
    return word_counts.join(matches, "key", "left").select(
        "key.doc_id",
        "n_words",
        F.coalesce(_count_covered_words(F.col("occurrences")), F.lit(0)).alias("n_hit"),
        F.coalesce("occurrences", F.array()).alias("occurrences"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.isnotnull("occurrences").alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, preserving all columns."""
    _, matches = _find_benchmark_matches(documents, benchmark, window_words)
    return exclude_keys(documents, row_key(), stash(matches.select("key")))


def _find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: `key` and `n_words` per row, and `occurrences` and `item_ids` per matching key."""
    if window_words < 1:
        raise ValueError("window_words must be positive")
    texts = documents.select(row_key().alias("key"), text_or_empty().alias("text"))
    windows = stash(_with_shingles(_build_benchmark_windows(benchmark, window_words)))
    widths = [
        row[0]
        for row in windows.select(F.least("length", F.lit(SHINGLE_WORDS)))
        .distinct()
        .collect()
    ]
    widths = widths or [SHINGLE_WORDS]
    prefix_index = stash(
        _build_prefix_index(windows, _count_shingle_frequencies(texts, windows, widths))
    )
    document_probes = stash(
        _build_probes(
            texts, prefix_index, widths, reach=max(window_words - SHINGLE_WORDS, 0)
        )
    )

    probes = document_probes.select("key", "n_words", F.inline("probes"))
    candidates = (
        salted_join_groups(probes, prefix_index, ["shingle"], "frequency")
        .select(
            "key",
            "n_words",
            "position",
            "context_start",
            "context",
            F.inline("windows"),
        )
        .withColumn("start", F.col("position") - F.col("place"))
        .filter("length <= n_words AND start BETWEEN 0 AND n_words - length")
    )
    slice_start = (
        F.greatest(F.col("start") - F.col("context_start"), F.lit(0)).cast("int") + 1
    )
    candidate_text = F.array_join(
        F.slice(F.split("context", " +"), slice_start, F.col("length")), " "
    )
    verified = candidates.filter(candidate_text == F.col("text")).withColumn(
        "item_id", F.explode_outer("item_ids")
    )
    matches = verified.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "length"))).alias("occurrences"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return document_probes.select("key", "n_words"), matches


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per distinct window, with its `text`, its `length` in words and the `item_ids` that contain it."""
    lowercased = F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    items = benchmark.select(
        "item_id", F.array_remove(F.split(lowercased, SEPARATORS), "").alias("words")
    )
    length = F.least(F.size("words"), F.lit(window_words))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    texts = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, length), " ")
    )
    return (
        items.filter(F.size("words") > 0)
        .select("item_id", length.alias("length"), texts.alias("texts"))
        .select("item_id", "length", F.explode_outer("texts").alias("text"))
        .groupBy("text", "length")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _with_shingles(windows: DataFrame) -> DataFrame:
    @F.arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        hashes, offsets = Words.of(texts, NORMALIZATION_TABLE).shingles(SHINGLE_WORDS)
        return to_list_array(hashes.view(np.int64), offsets)

    return windows.withColumn("shingles", hash_shingles("text"))


def _count_shingle_frequencies(
    texts: DataFrame, windows: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Count the corpus frequency of each benchmark shingle. The result may include Bloom filter false positives."""
    broadcast_filter = BloomFilter.of(
        windows.select(F.explode("shingles").alias("shingle")), F.col("shingle")
    ).for_tasks()

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words = Words.of(batch["text"], NORMALIZATION_TABLE)
            hashes_by_width = (words.shingles(width)[0] for width in widths)
            shingles, counts = count_keys(
                hashes[may_contain(broadcast_filter.value, hashes)]
                for hashes in hashes_by_width
            )
            yield pa.record_batch(
                {"shingle": shingles.view(np.int64), "frequency": counts}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, frequency long"
    )
    return stash(
        partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))
    )


def _build_prefix_index(windows: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Index `windows` by their rarest shingle, recording its `frequency` and its offset (`place`) in each window.

    A window whose rarest shingle does not appear in the corpus cannot match, so it is dropped.
    """
    shingles = windows.select(
        "text", F.posexplode("shingles").alias("place", "shingle")
    )
    rarest_shingles = (
        shingles.join(frequencies, "shingle", "left")
        .fillna(0, ["frequency"])
        .groupBy("text")
        .agg(F.min(F.struct("frequency", "shingle", "place")).alias("rarest"))
        .select("text", "rarest.*")
    )
    return (
        windows.join(rarest_shingles.filter("frequency > 0"), "text")
        .groupBy("shingle", "frequency")
        .agg(
            F.collect_list(F.struct("text", "length", "place", "item_ids")).alias(
                "windows"
            )
        )
    )


def _build_probes(
    texts: DataFrame, prefix_index: DataFrame, widths: Sequence[int], reach: int
) -> DataFrame:
    """Return each row's shingles that may be in the prefix index, with `reach` words on either side as `context`."""
    broadcast_filter = BloomFilter.of(prefix_index, F.col("shingle")).for_tasks()

    def find_candidate_shingles(words: Words, width: int) -> np.ndarray:
        hashes, offsets = words.shingles(width)
        indices = may_contain(broadcast_filter.value, hashes)
        row = np.searchsorted(offsets, indices, "right") - 1
        return np.stack([row, indices - offsets[row], hashes[indices].view(np.int64)])

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words = Words.of(batch["text"], NORMALIZATION_TABLE)
            candidates = np.hstack(
                [find_candidate_shingles(words, width) for width in widths]
            )
            row, position, shingle = candidates[
                :, np.argsort(candidates[0], kind="stable")
            ]
            start = np.maximum(position - reach, 0)
            end = np.minimum(position + SHINGLE_WORDS + reach, words.counts[row])
            context = _extract_passages(
                words, words.bounds[row] + start, words.bounds[row] + end - 1
            )
            probes = pa.StructArray.from_arrays(
                [shingle, position, start, context],
                ["shingle", "position", "context_start", "context"],
            )
            probes_by_row = to_list_array(
                probes, np.searchsorted(row, np.arange(len(batch) + 1))
            )
            yield pa.record_batch(
                {"key": batch["key"], "n_words": words.counts, "probes": probes_by_row}
            )

    return texts.mapInArrow(generate_probes, PROBES_SCHEMA)


def _extract_passages(
    words: Words, first_word: np.ndarray, last_word: np.ndarray
) -> pa.Array:
    sizes = (
        words.starts[last_word] + words.lengths[last_word] - words.starts[first_word]
    )
    return to_binary_array(
        words.data[ranges(words.starts[first_word], sizes)], lengths_to_offsets(sizes)
    ).cast(pa.string())


def _count_covered_words(occurrences: Column) -> Column:
    """Count the words covered by a sorted array of spans, counting overlaps once."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["start"] + span["length"])
        word_count = acc["words"] + end - F.greatest(acc["end"], span["start"])
        return F.struct(end.alias("end"), word_count.alias("words"))

    return F.aggregate(
        occurrences, F.expr("named_struct('end', 0L, 'words', 0L)"), merge_span
    )["words"]
