"""NumPy helpers for ragged arrays, stored as contiguous variable-length segments of one flat array.

Segment `i` is `values[offsets[i]:offsets[i + 1]]`, as in an Arrow list array.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 generator constants.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
SPLITMIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 mixer. Each `seed` gives a different permutation."""
    values = values + np.uint64((seed + 1) * GOLDEN_GAMMA % 2**64)
    for shift, multiplier in SPLITMIX_ROUNDS:
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer or boolean array. Empty segments sum to zero."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any column. The first row is always true."""
    is_changed = np.ones(len(columns[0]), bool)
    is_changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_changed


def deduplicate_segments(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the distinct values and their new offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = changes(values)
    is_first[offsets[offsets < len(values)]] = True
    unique_indices = np.flatnonzero(is_first)
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def count_keys(chunks: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct keys and their counts across one or more chunks, holding one full chunk in memory at a time."""
    keys, counts = zip(*(np.unique(chunk, return_counts=True) for chunk in chunks))
    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    return unique_keys, np.bincount(
        inverse, np.concatenate(counts), len(unique_keys)
    ).astype(np.int64)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each segment."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `target_bytes` in the `text` column, to bound per-task memory use."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + 1
        starts = np.flatnonzero(changes(lengths_to_offsets(sizes)[:-1] // target_bytes))
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)
