"""SuperMinHash signatures and LSH banding.

Each element assigns ranks 0, 1, 2, ... to the slots using its own random permutation, so it is the minimum in only a few
slots. The fraction of matching slots estimates Jaccard similarity with lower variance than independent hashes. See Ertl,
"SuperMinHash - A New Minwise Hashing Algorithm for Jaccard Similarity Estimation" (2017).
"""

from __future__ import annotations

import numpy as np

from stumpline.llm.arrays import mix64, offsets_to_segment_ids

MAX_SLOTS = 256
# A slot value packs the rank into the high bits and a random fraction into this many low bits.
FRACTION_BITS = 40
EMPTY_SLOT = np.iinfo(np.int64).max
# Bounds memory use: each element in a batch stores its own slot permutation, at one byte per slot.
ELEMENTS_AT_ONCE = 1 << 16


def super_min_hash(elements: np.ndarray, offsets: np.ndarray, slots: int) -> np.ndarray:
    """Compute one signature for each segment of unsigned 64-bit elements delimited by `offsets`."""
    signatures = np.full((len(offsets) - 1, slots), EMPTY_SLOT)
    set_ids = offsets_to_segment_ids(offsets)
    for start in range(0, len(elements), ELEMENTS_AT_ONCE):
        batch = slice(start, start + ELEMENTS_AT_ONCE)
        first, last = set_ids[batch][[0, -1]]
        _update_signatures(
            signatures[first : last + 1], set_ids[batch] - first, elements[batch]
        )
    return signatures


def draw_shuffle_step(
    elements: np.ndarray, rank: int, slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's swap index (at least `rank`) and candidate slot value for one Fisher-Yates step."""
    random_bits = mix64(elements, rank)
    high_bits = (random_bits >> np.uint64(FRACTION_BITS)).view(np.int64)
    fraction = random_bits.view(np.int64) & (2**FRACTION_BITS - 1)
    return (
        rank + (high_bits * (slots - rank) >> (64 - FRACTION_BITS)),
        (rank << FRACTION_BITS) | fraction,
    )


def choose_band_width(slots: int, threshold: float, max_miss_rate: float) -> int:
    """Return the largest band width whose false negative rate at `threshold` is at most `max_miss_rate`, or else 1."""
    valid_widths = [
        width
        for width in range(1, slots + 1)
        if (1 - threshold**width) ** (slots // width) <= max_miss_rate
    ]
    return max(valid_widths, default=1)


def hash_bands(signatures: np.ndarray, width: int) -> np.ndarray:
    """Hash each band of each signature. Hashes match when the band index and all of its slot values match."""
    num_bands = signatures.shape[1] // width
    indexed_values = signatures[:, : num_bands * width] * MAX_SLOTS + np.arange(
        num_bands * width
    )
    return (
        mix64(indexed_values.view(np.uint64))
        .reshape(len(signatures), num_bands, width)
        .sum(axis=2)
        .view(np.int64)
    )


def _update_signatures(
    signatures: np.ndarray, set_ids: np.ndarray, elements: np.ndarray
) -> None:
    """Update signatures with a vectorized Fisher-Yates shuffle. A set stops once no higher rank can lower a slot."""
    slots = signatures.shape[1]
    # Permutations are stored XORed with the identity permutation, so they can be zero-initialized.
    permutations = np.zeros(len(elements) * slots, np.uint8)
    offsets = np.arange(len(elements)) * slots
    for rank in range(slots):
        swap_idx, value = draw_shuffle_step(elements, rank, slots)
        slot = permutations[offsets + swap_idx] ^ swap_idx
        permutations[offsets + swap_idx] = permutations[offsets + rank] ^ (
            swap_idx ^ rank
        )
        np.minimum.at(signatures.reshape(-1), set_ids * slots + slot, value)
        is_active = (signatures.max(axis=1) >> FRACTION_BITS > rank)[set_ids]
        if not is_active.any():
            return
        set_ids = set_ids[is_active]
        elements = elements[is_active]
        offsets = offsets[is_active]
