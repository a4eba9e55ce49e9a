"""Normalize leetspeak, spaced-out letters and repeated characters with a noisy-channel decoder.

Each character can be kept, replaced by a letter it resembles, or deleted as filler. These candidates form a lattice,
and the Viterbi algorithm finds the path that minimizes channel cost plus language-model cost. The model resets at each
word boundary, so only ambiguous spans are decoded. The spans in a batch are deduplicated and decoded together in one
vectorized pass.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from stumpline.llm.arrays import lengths_to_offsets, changes, ranges
from stumpline.llm.character_model import (
    LETTER_BYTES,
    CODE_POINT_TO_SYMBOL,
    CharacterModel,
    to_code_points,
    lookup_code_points,
)
from stumpline.llm.words import SPACE_BYTE, hash_spans

# Candidate letters for each character: leetspeak first, then Cyrillic homoglyphs of Latin letters.
HOMOGLYPHS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "gb",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{
        "@": "a",
        "$": "s",
        "!": "il",
        "|": "li",
        "+": "t",
        "(": "c",
        "€": "e",
        "µ": "u",
    },
    **{
        "а": "a",
        "е": "e",
        "і": "i",
        "о": "o",
        "р": "p",
        "с": "c",
        "ѕ": "s",
        "у": "y",
        "х": "x",
    },
}
# Characters inserted between letters to obfuscate a word; the last five are invisible.
FILLER_CHARS = ".-_*~/\u00ad\u200b\u200c\u200d\ufeff"

# Channel costs in tenths of a nat, the same unit as the language model.
SYMBOL_AS_ITSELF, SYMBOL_AS_LETTER = 10, 25
SPACE_DROPPED = 5
FILLER_DROPPED = 25
STRETCH_DROPPED = 15
DOUBLE_DROPPED = 50
IMPOSSIBLE = DROPPED = -1
# Longer spans are decoded in chunks of this many characters.
MAX_LATTICE_LENGTH = 96
COST_BITS = 16

LETTER, LATIN, DIGIT, LOOK_ALIKE, FILLER, SPACE = (
    np.uint8(1 << bit) for bit in range(6)
)


def _build_character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables by code point: flags, up to two candidate letters, and the byte used to detect repeats."""
    characters = np.arange(len(LETTER_BYTES), dtype="<u4").view("<U1")
    letters = np.zeros((len(characters), 2), np.uint8)
    for character, replacements in HOMOGLYPHS.items():
        letters[ord(character), : len(replacements)] = list(replacements.encode())
    flags = (
        LETTER * (LETTER_BYTES != SPACE_BYTE)
        | LATIN * ((LETTER_BYTES != SPACE_BYTE) & (characters < "ɐ"))
        | DIGIT * np.char.isdigit(characters)
        | LOOK_ALIKE * (letters[:, 0] > 0)
        | FILLER * np.isin(characters, list(FILLER_CHARS))
        | SPACE * np.char.isspace(characters)
    )
    return flags, letters, np.where(letters[:, 0] > 0, letters[:, 0], LETTER_BYTES)


FLAGS, STANDS_FOR, SHAPES = _build_character_tables()


def deobfuscate_texts(texts: pa.Array, model: CharacterModel) -> pa.Array:
    """Return the most likely plain spelling of each text, e.g. "5tuuup!d" and "s t u p i d" both become "stupid"."""
    code_points, offsets = deobfuscate_code_points(*to_code_points(texts), model)
    concatenated = code_points.tobytes().decode("utf-32-le")
    return pa.array(
        [concatenated[start : end - 1] for start, end in pairwise(offsets.tolist())],
        pa.string(),
    )


def deobfuscate_code_points(
    code_points: np.ndarray, offsets: np.ndarray, model: CharacterModel
) -> tuple[np.ndarray, np.ndarray]:
    """Deobfuscate texts, taking and returning code points and offsets in the format of `to_code_points`."""
    starts, lengths = _find_candidate_spans(code_points)
    span_hashes = hash_spans(
        code_points.view(np.uint8),
        code_points.itemsize * starts,
        code_points.itemsize * lengths,
    )
    _, unique_indices, inverse_indices = np.unique(
        span_hashes, return_index=True, return_inverse=True
    )
    lattice_offsets = lengths_to_offsets(lengths[unique_indices] + 1)
    characters = code_points[
        ranges(starts[unique_indices], lengths[unique_indices] + 1)
    ]
    characters[lattice_offsets[1:] - 1] = ord("\n")
    decoded = viterbi(*get_character_candidates(characters), lattice_offsets, model)

    restored = code_points.copy()
    restored[ranges(starts, lengths)] = decoded[
        ranges(lattice_offsets[inverse_indices], lengths)
    ]
    is_dropped = restored == DROPPED
    return restored[~is_dropped], offsets - np.searchsorted(
        np.flatnonzero(is_dropped), offsets
    )


def get_character_candidates(characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidates per character and their channel costs: unchanged, two substitutions, and deletion."""
    flags = lookup_code_points(FLAGS, characters)
    letters = lookup_code_points(STANDS_FOR, characters)
    is_repeat = _flag_repeated_chars(characters)
    is_elongated = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    candidates = np.empty((len(characters), 4), np.int32)
    candidates[:, 0], candidates[:, 1:3], candidates[:, 3] = (
        characters,
        letters,
        DROPPED,
    )
    costs = np.full(candidates.shape, IMPOSSIBLE, np.int8)
    costs[:, 0] = SYMBOL_AS_ITSELF * (flags & LOOK_ALIKE > 0)
    costs[:, 1:3][letters > 0] = SYMBOL_AS_LETTER
    costs[is_repeat, 3], costs[is_elongated, 3] = DOUBLE_DROPPED, STRETCH_DROPPED
    costs[flags & FILLER > 0, 3], costs[characters == SPACE_BYTE, 3] = (
        FILLER_DROPPED,
        SPACE_DROPPED,
    )
    return candidates, costs


def viterbi(
    candidates: np.ndarray,
    costs: np.ndarray,
    offsets: np.ndarray,
    model: CharacterModel,
) -> np.ndarray:
    """Return the candidate at each position on the minimum-cost path through its lattice.

    Each lattice must end with a single non-letter character, where all its paths converge on the model's start state.
    """
    is_last = np.zeros(len(candidates), bool)
    is_last[offsets[1:] - 1] = True
    position = offsets[:-1]
    state = np.full(len(position), model.start)
    total_cost = np.zeros(len(position), np.int64)
    backpointers, steps = np.arange(len(position)), []
    while len(position):
        path, choice = np.nonzero(costs[position] != IMPOSSIBLE)
        position, state = position[path], state[path]
        output = candidates[position, choice]
        symbol = lookup_code_points(CODE_POINT_TO_SYMBOL, output)
        is_emitted = output != DROPPED
        total_cost = (
            total_cost[path]
            + costs[position, choice]
            + is_emitted * model.costs[state, symbol]
        )
        state = np.where(is_emitted, model.successors[state, symbol], state)

        node = position * len(model.costs) + state
        sort_order = np.argsort(node << COST_BITS | total_cost, kind="stable")
        best = sort_order[changes(node[sort_order])]
        steps.append((position[best], output[best], backpointers[path[best]]))
        backpointers = np.flatnonzero(~is_last[position[best]])
        active = best[backpointers]
        position = position[active] + 1
        state = state[active]
        total_cost = total_cost[active]

    decoded = np.zeros(len(candidates), np.int32)
    path_indices = np.zeros(0, np.int64)
    for position, output, backpointers in reversed(steps):
        path_indices = np.concatenate([path_indices, np.flatnonzero(is_last[position])])
        decoded[position[path_indices]] = output[path_indices]
        path_indices = backpointers[path_indices]
    return decoded


def _flag_repeated_chars(code_points: np.ndarray) -> np.ndarray:
    normalized = lookup_code_points(SHAPES, code_points)
    return (normalized == np.roll(normalized, 1)) & (normalized != SPACE_BYTE)


def _find_candidate_spans(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of whitespace-delimited spans that may be obfuscated.

    Spaced-out letters form a single span.
    """
    flags = lookup_code_points(FLAGS, code_points)
    prev_flags = np.roll(flags, 1)
    next_flags = np.roll(flags, -1)
    letter_like = LETTER | LOOK_ALIKE
    is_isolated = (flags & letter_like > 0) & (
        (prev_flags | next_flags) & (LETTER | DIGIT) == 0
    )
    is_letter_spacing = (
        (code_points == SPACE_BYTE) & np.roll(is_isolated, 1) & np.roll(is_isolated, -1)
    )
    is_ambiguous = (
        is_letter_spacing
        | (_flag_repeated_chars(code_points) & (flags & LETTER > 0))
        | ((flags & LOOK_ALIKE > 0) & ((prev_flags | next_flags) & LATIN > 0))
        | (
            (flags & FILLER > 0)
            & (prev_flags & letter_like > 0)
            & (next_flags & letter_like > 0)
            & ((prev_flags | next_flags) & LETTER > 0)
        )
    )
    boundaries = np.flatnonzero(
        np.diff((flags & SPACE == 0) | is_letter_spacing, prepend=False)
    )
    end_indices = np.searchsorted(boundaries, np.flatnonzero(is_ambiguous), "right")
    end_indices = end_indices[changes(end_indices)]
    starts = boundaries[end_indices - 1]
    ends = boundaries[end_indices]
    chunk_counts = (ends - starts - 1) // MAX_LATTICE_LENGTH + 1
    starts = np.repeat(starts, chunk_counts) + MAX_LATTICE_LENGTH * ranges(
        0, chunk_counts
    )
    return starts, np.minimum(
        np.repeat(ends, chunk_counts) - starts, MAX_LATTICE_LENGTH
    )
