"""Vectorized word splitting, word hashing and shingling for batches of texts, with no per-word Python loop."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stumpline.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    deduplicate_segments,
    mix64,
    ranges,
)

SPACE_BYTE = ord(" ")
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def build_normalization_table(separator_pattern: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII matches of `separator_pattern` to spaces."""
    return re.sub(separator_pattern.encode(), b" ", bytes(range(256))).lower()


WHITESPACE_NORMALIZATION_TABLE = build_normalization_table(r"[\x20\x09-\x0D]")


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts as UTF-8 with a space after each. Return the bytes and text offsets, which include the spaces."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return b" ".join([*encoded, b""]), lengths_to_offsets(
        [len(text) + 1 for text in encoded]
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[positions] & LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * np.uint64(GOLDEN_GAMMA)
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    num_extra_blocks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, num_extra_blocks)
    block_offsets = 8 * ranges(1, num_extra_blocks)
    np.add.at(
        hashes,
        span_idx,
        hash_blocks(
            starts[span_idx] + block_offsets, lengths[span_idx] - block_offsets
        ),
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order. Text `i` covers the word indices `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        normalization_table: bytes = WHITESPACE_NORMALIZATION_TABLE,
    ) -> Words:
        joined, text_offsets = concat_utf8(texts)
        return cls.between_blanks(
            np.frombuffer(joined.translate(normalization_table), np.uint8), text_offsets
        )

    @classmethod
    def between_blanks(cls, data: np.ndarray, text_offsets: np.ndarray) -> Words:
        """Split bytes into words. Separators must already be normalized to spaces, and every text must end with one."""
        edges = np.flatnonzero(np.diff(data != SPACE_BYTE, prepend=False))
        starts = edges[::2].copy()
        lengths = edges[1::2] - edges[::2]
        return cls(
            data,
            starts,
            lengths,
            hash_spans(data, starts, lengths),
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `width`-word shingles, in order, and their offsets per text.

        A text with at least one but fewer than `width` words yields one shingle, the same as at its own word count.
        """
        counts = self.counts
        remaining = np.repeat(self.bounds[1:], counts) - np.arange(len(self.hashes))
        sums = self.hashes.copy()
        for shift in range(1, width):
            sums[:-shift] += (
                self.hashes[shift:]
                * np.uint64(pow(GOLDEN_GAMMA, shift, 2**64))
                * (remaining[:-shift] > shift)
            )
        shingle_counts = np.maximum(counts - width + 1, np.minimum(counts, 1))
        return mix64(
            sums[ranges(self.bounds[:-1], shingle_counts)]
        ), lengths_to_offsets(shingle_counts)

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        return deduplicate_segments(*self.shingles(width))
