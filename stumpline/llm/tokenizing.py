"""Tokenization with pretrained vocabularies: `tokenizers` JSON files and `tiktoken` rank files."""

from __future__ import annotations

import base64
import os
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from stumpline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    split_batches_by_bytes,
)
from stumpline.llm.words import concat_utf8

MOST_REMEMBERED_WORDS = 1_500_000
# Bounds memory use: `tokenizers` holds on the order of a hundred bytes per token while encoding.
BYTES_PER_CALL = 1 << 16

# Standard byte-level pre-tokenization pattern. The repetition limit stops long whitespace runs overflowing the matcher.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,100000}(?!\S)|\s+"

OTHER, SPACE, LETTER, PUNCTUATION = range(4)
BYTE_CLASSES = bytes(
    (
        SPACE
        if byte.isspace()
        else (
            LETTER
            if byte.isalpha()
            else PUNCTUATION if byte in b'.,;:!?")*%&$#' else OTHER
        )
    )
    for byte in (bytes([value]) for value in range(256))
)
# Encodes differently word by word if the tokenizer uses context across whitespace or letter-punctuation boundaries.
PROBE_TEXT = ' It\'s one,  two.\n\nThree!? (e.g. "four")\tétés; 10% C# '


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer file on the driver. Its contents ship with the job, so executors need no local copy."""
    return Path(path).read_text(encoding="utf-8")


class RankEncoder:
    """Byte-level BPE encoder built from a rank file. Encoding is lossless, so token lengths give exact byte offsets.

    Each special token maps to a single id, allocated after the vocabulary and the id usually reserved for end-of-text.
    """

    def __init__(
        self,
        definition: str,
        special_tokens: Sequence[str],
        pattern: str = SPLIT_PATTERN,
    ):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, definition.splitlines())
        }
        special_ids = {
            token: token_id
            for token_id, token in enumerate(
                special_tokens, start=max(ranks.values()) + 2
            )
        }
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special_ids
        )
        self._lengths = np.zeros(self._encoding.n_vocab, np.int64)
        self._lengths[[*ranks.values(), *special_ids.values()]] = [
            *map(len, [*ranks, *map(str.encode, special_ids)])
        ]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and their byte offsets in the UTF-8 encoded text."""
        ids = self._encoding.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )
        return ids, lengths_to_offsets(self._lengths[ids])

    def decode(self, ids: np.ndarray) -> str:
        return self._encoding.decode(ids.tolist(), errors="strict")


class TextEncoder:
    """Encodes whole texts with any JSON tokenizer. Single-threaded by default, with no truncation or padding."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the uint32 token ids of each text, without adding special tokens."""
        ids, counts = [np.zeros(0, np.uint32)], []
        for batch in split_batches_by_bytes(
            [pa.record_batch({"text": texts})], BYTES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                batch["text"].to_pylist(), add_special_tokens=False
            )
            ids_per_text = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(ids_per_text), np.uint32))
            counts += map(len, ids_per_text)
        return to_list_array(np.concatenate(ids), lengths_to_offsets(counts))


class WordEncoder:
    """Produces the same ids as `TextEncoder` several times faster by caching the encoding of each word.

    Only supports tokenizers that discard whitespace and never merge a letter with the punctuation that follows it.
    """

    def __init__(self, definition: str):
        self._whole = TextEncoder(definition)
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        probe = pa.array([PROBE_TEXT])
        if not self.encode(probe).equals(self._whole.encode(probe)):
            raise ValueError("This tokenizer cannot be applied word by word.")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, word_offsets = _split_into_words(texts)
        words = words.dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return to_list_array(ids.values, ids.offsets.to_numpy()[word_offsets])

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, caching new words until full. Common words appear early, so none are evicted."""
        input_idx = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        new_words = distinct_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays(
            [self._ids, self._whole.encode(new_words.cast(pa.string()))]
        )
        self._words = pa.concat_arrays([self._words, new_words])[:MOST_REMEMBERED_WORDS]
        self._ids = ids[:MOST_REMEMBERED_WORDS]
        return ids.take(cache_idx)


def _split_into_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    joined, text_offsets = concat_utf8(texts)
    classes = np.frombuffer(joined.translate(BYTE_CLASSES), np.uint8)
    is_non_space = classes != SPACE
    is_word_start = is_non_space.copy()
    is_word_start[1:] &= (classes[:-1] == SPACE) | (
        (classes[:-1] == LETTER) & (classes[1:] == PUNCTUATION)
    )
    data = np.frombuffer(joined, np.uint8)[is_non_space]
    words = to_binary_array(
        data, np.append(np.flatnonzero(is_word_start[is_non_space]), len(data))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), text_offsets)
