"""Split texts into passages and extract a feature vector for each passage."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from stumpline.llm.arrays import (
    lengths_to_offsets,
    changes,
    mix64,
    offsets_to_segment_ids,
    ranges,
)
from stumpline.llm.words import WHITESPACE_NORMALIZATION_TABLE, Words, concat_utf8

# Classes for the byte histogram. Each punctuation mark has its own class, and one extra class covers all other bytes.
BYTE_CLASSES = [
    (string.ascii_lowercase.encode() + bytes(range(128, 256))),
    *(
        chars.encode()
        for chars in (
            string.ascii_uppercase,
            string.digits,
            " ",
            "\n",
            *string.punctuation,
        )
    ),
]
CLASS_OF_BYTE = bytes(
    next(
        (class_id for class_id, members in enumerate(BYTE_CLASSES) if byte in members),
        len(BYTE_CLASSES),
    )
    for byte in range(256)
)
WORD_LENGTH_CLASSES = 8
VOCABULARY_BUCKETS = 64
REPEATED_RUN_WORDS = 4
# Surface features come first, followed by the hashed vocabulary features.
NUM_SURFACE_FEATURES = len(BYTE_CLASSES) + 1 + WORD_LENGTH_CLASSES + 6
NUM_FEATURES = NUM_SURFACE_FEATURES + VOCABULARY_BUCKETS


def encode_passages(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return `NUM_FEATURES` features per passage, and the offsets of each text's passages.

    Texts are split into near-equal passages of at most `passage_words` words; one with no words is one empty passage.
    The features cover character classes, word lengths, repetition within and across passages, and vocabulary.
    """
    buffer, text_offsets = concat_utf8(texts)
    words = Words.between_blanks(
        np.frombuffer(buffer.translate(WHITESPACE_NORMALIZATION_TABLE), np.uint8),
        text_offsets,
    )
    passage_counts = np.maximum(-(-words.counts // passage_words), 1)
    offsets = lengths_to_offsets(passage_counts)
    text_ids = offsets_to_segment_ids(words.bounds)
    passage_ids = (
        offsets[text_ids]
        + ranges(0, words.counts) * passage_counts[text_ids] // words.counts[text_ids]
    )
    sizes = np.bincount(passage_ids, minlength=offsets[-1])

    byte_offsets = np.append(words.starts, len(buffer))[lengths_to_offsets(sizes)]
    byte_offsets[offsets] = text_offsets
    byte_classes = np.frombuffer(buffer.translate(CLASS_OF_BYTE), np.uint8)

    def sqrt_frequencies(
        segment_ids: np.ndarray, classes: np.ndarray, n_classes: int
    ) -> np.ndarray:
        counts = np.bincount(
            segment_ids * n_classes + classes, minlength=len(sizes) * n_classes
        ).reshape(-1, n_classes)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    def word_fraction(segment_ids: np.ndarray) -> np.ndarray:
        return np.bincount(segment_ids, minlength=len(sizes)) / np.maximum(sizes, 1)

    ngrams, ngram_offsets = words.shingles(REPEATED_RUN_WORDS)
    ngram_passage_ids = passage_ids[ranges(words.bounds[:-1], np.diff(ngram_offsets))]
    text_word_counts = np.repeat(words.counts, passage_counts)
    features = [
        sqrt_frequencies(
            offsets_to_segment_ids(byte_offsets), byte_classes, len(BYTE_CLASSES) + 1
        ),
        sqrt_frequencies(
            passage_ids,
            np.minimum(words.lengths // 2, WORD_LENGTH_CLASSES - 1),
            WORD_LENGTH_CLASSES,
        ),
        word_fraction(passage_ids[~changes(words.hashes, passage_ids)]),
        word_fraction(passage_ids[_flag_repeated_hashes(words.hashes, passage_ids)]),
        word_fraction(
            ngram_passage_ids[
                _flag_repeated_hashes(ngrams, offsets_to_segment_ids(ngram_offsets))
            ]
        ),
        sizes / passage_words,
        sizes / np.maximum(text_word_counts, 1),
        np.log1p(text_word_counts) / 10,
        sqrt_frequencies(
            passage_ids,
            (words.hashes % np.uint64(VOCABULARY_BUCKETS)).view(np.int64),
            VOCABULARY_BUCKETS,
        ),
    ]
    return np.column_stack(features).astype(np.float32), offsets


def _flag_repeated_hashes(hashes: np.ndarray, segment_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once within their segment."""
    _, inverse, counts = np.unique(
        hashes ^ mix64(segment_ids.view(np.uint64)),
        return_inverse=True,
        return_counts=True,
    )
    return counts[inverse] > 1
