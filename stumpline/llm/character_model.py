"""A character n-gram language model of words, fitted on a whole corpus and stored as a table-driven automaton."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.llm.arrays import lengths_to_offsets, split_batches_by_bytes, count_keys
from stumpline.llm.frames import select_texts
from stumpline.llm.words import SPACE_BYTE

# The alphabet consists of a word boundary symbol, a to z, and five buckets shared by all other letters.
SYMBOL_BITS, SYMBOLS, EDGE = 5, 32, 0
# Costs are negative log probabilities in tenths of a nat. The cap gives unseen spellings a non-zero probability.
COST_PER_NAT, HIGHEST_COST = 10, 120


def _letter_byte(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return SPACE_BYTE
    code_point = ord(character.lower()[0])
    return code_point if code_point < 128 else 128 + code_point % 128


# Byte and symbol lookup tables by code point. Letters and accents map to a case-insensitive byte, the rest to a space.
LETTER_BYTES = np.array([_letter_byte(chr(code)) for code in range(1 << 16)], np.uint8)
CODE_POINT_TO_SYMBOL = np.where(
    LETTER_BYTES < 128, LETTER_BYTES % 32, 27 + LETTER_BYTES % 5
)


class CharacterModel(NamedTuple):
    """In state `s`, symbol `c` costs `costs[s, c]` and transitions to `successors[s, c]`. Words begin in `start`."""

    costs: np.ndarray
    successors: np.ndarray
    start: int


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Append a newline to each text and return the concatenated code points and offsets, including the newlines."""
    strings = texts.to_pylist()
    code_points = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), "<i4")
    return code_points, lengths_to_offsets([len(text) + 1 for text in strings])


def lookup_code_points(table: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Look up code points in `table`, clipping out-of-range values to the last entry, which is not a letter."""
    return table.take(code_points, axis=0, mode="clip")


def fit_character_model(
    documents: DataFrame, order: int = 5, max_contexts: int = 1 << 16
) -> CharacterModel:
    """Fit a character `order`-gram model with Witten-Bell smoothing on all words in `documents`.

    The `max_contexts` most frequent contexts become states, and rarer ones back off to their suffixes. Each state takes
    160 bytes, so model size is bounded regardless of the corpus. A corpus with no letters gives a uniform distribution.
    """
    if not 2 <= order <= 6 or max_contexts < 1:
        raise ValueError("order must be between 2 and 6, and max_contexts positive")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngrams, counts = count_keys(
                _extract_ngrams(chunk["text"], order)
                for chunk in split_batches_by_bytes([batch], 2 << 20)
            )
            yield pa.record_batch({"gram": ngrams, "seen": counts})

    partial_counts_df = (
        select_texts(documents)
        .select("text")
        .mapInArrow(count_ngrams, "gram int, seen long")
    )
    # A context is encoded as a leading 1 followed by its symbols, so the empty context is 1.
    prefix = F.shiftright("gram", SYMBOL_BITS)
    context_suffixes = F.array(
        *(SYMBOLS**length + prefix % SYMBOLS**length for length in range(order))
    )
    contexts_df = (
        partial_counts_df.groupBy("gram")
        .agg(F.sum("seen").alias("seen"))
        .select(
            F.explode(context_suffixes).alias("context"),
            (F.col("gram") % SYMBOLS).alias("symbol"),
            "seen",
        )
        .groupBy("context", "symbol")
        .agg(F.sum("seen").alias("seen"))
        .groupBy("context")
        .agg(
            F.sum("seen").alias("total"),
            F.collect_list(F.struct("symbol", "seen")).alias("followers"),
        )
    )
    return _build_automaton(
        contexts_df.orderBy(F.desc("total"), "context").limit(max_contexts).toArrow(),
        order,
    )


def _extract_ngrams(texts: pa.Array, order: int) -> np.ndarray:
    """Extract a bit-packed n-gram at each letter and word end, left-padding each word with boundary symbols."""
    symbols = lookup_code_points(CODE_POINT_TO_SYMBOL, to_code_points(texts)[0])
    ngrams = symbols.astype(np.int32)
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, order):
        in_word[lag:] &= symbols[:-lag] != EDGE
        ngrams[lag:] |= (symbols[:-lag] * in_word[lag:]).astype(np.int32) << (
            SYMBOL_BITS * lag
        )
    return ngrams[ngrams != 0]


def _build_automaton(table: pa.Table, order: int) -> CharacterModel:
    """Build the cost and transition tables, shortest contexts first.

    Each context is initialised from its suffix, which is always at least as frequent.
    """
    table = table.sort_by("context")
    contexts = (
        table["context"].to_numpy().astype(np.int64)
        if len(table)
        else np.ones(1, np.int64)
    )
    next_symbols = pc.list_flatten(table["followers"]).combine_chunks()
    counts = np.zeros((len(contexts), SYMBOLS), np.float32)
    row_indices = pc.list_parent_indices(table["followers"]).to_numpy()
    counts[row_indices, next_symbols.field("symbol").to_numpy()] = next_symbols.field(
        "seen"
    ).to_numpy()

    probs = np.full(counts.shape, 1 / SYMBOLS, np.float32)
    successors = np.zeros(counts.shape, np.int32)
    for length in range(order):
        states = slice(
            *np.searchsorted(contexts, [SYMBOLS**length, 2 * SYMBOLS**length])
        )
        suffix_base = SYMBOLS ** max(length - 1, 0)
        backoff_states = np.searchsorted(
            contexts, suffix_base + contexts[states] % suffix_base
        )
        num_distinct = np.maximum(
            np.count_nonzero(counts[states], axis=1, keepdims=True), 1
        )
        probs[states] = (counts[states] + num_distinct * probs[backoff_states]) / (
            counts[states].sum(1)[:, None] + num_distinct
        )
        next_contexts = contexts[states, None] * SYMBOLS + np.arange(SYMBOLS)
        candidates = np.minimum(
            np.searchsorted(contexts, next_contexts), len(contexts) - 1
        )
        successors[states] = np.where(
            contexts[candidates] == next_contexts,
            candidates,
            successors[backoff_states],
        )

    start_state = int(
        np.flatnonzero(np.isin(contexts, SYMBOLS ** np.arange(order)))[-1]
    )
    costs = np.minimum(
        np.rint(-COST_PER_NAT * np.log(probs + 1e-30)), HIGHEST_COST
    ).astype(np.uint8)
    successors[:, EDGE], costs[start_state, EDGE] = start_state, 0
    return CharacterModel(costs, successors, start_state)
