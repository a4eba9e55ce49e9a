"""Toxicity scoring that is robust to obfuscated spellings.

Each text is first deobfuscated by the noisy-channel decoder. Markers (words, stems and prefixes that indicate toxicity)
are then learned from the labels, in any language, and a logistic regression scores a text from its strongest markers.
A few insults therefore count as much in a long text as in a short one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stumpline.llm.arrays import (
    changes,
    mix64,
    offsets_to_segment_ids,
    split_batches_by_bytes,
    count_keys,
)
from stumpline.llm.character_model import (
    LETTER_BYTES,
    CharacterModel,
    to_code_points,
    fit_character_model,
    lookup_code_points,
)
from stumpline.llm.deobfuscation import deobfuscate_code_points, deobfuscate_texts
from stumpline.llm.frames import WorkerSingleton, text_or_empty, select_texts
from stumpline.llm.training import sample_labelled_documents, sigmoid
from stumpline.llm.words import Words, hash_spans
from stumpline.scale.scratch import stash

STEM_LENGTH = 5
# Compound words are also matched by prefixes of these lengths, which may be harmless as standalone words.
PREFIX_LENGTHS = (4, 6, 7, 8)
# Each distinct word in a text adds one vote to each of its terms, capped at this many per term and text.
MAX_VOTES = 3
# Priors: one term in 3,000 is a marker, and this fraction of a marker's votes comes from toxic documents.
MARKER_LOG_ODDS, MARKER_PURITY = -8.0, 0.95
# Terms with lower log-odds of being a marker are pruned.
MIN_LOG_ODDS = -2.0
# A marker is incidental in a text if its support is below this fraction of the highest support in that text.
LEADING_SHARE = 0.25
TOP_K_MARKERS = 3
PREFILTER_BITS = 22
NO_TERM = 0
BYTES_PER_PORTION = 2 << 20
BYTES_PER_TALLY = 8 << 20
RIDGE, NEWTON_STEPS = 0.1, 30

Counts = TypeVar("Counts", Column, np.ndarray)


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model. `markers` holds `toxic` and `clean` vote counts per `term`; `weights` holds the feature weights."""

    spelling: CharacterModel
    markers: pa.Table
    toxic_share: float
    weights: np.ndarray


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 40_000,
    max_markers: int = 200_000,
) -> ToxicityModel:
    """Fit the character model on all documents, and the classifier on at most `max_training_rows` labelled 0 or 1.

    Text is the model's only input. With no toxic examples, every score is near 0.
    """
    spark = documents.sparkSession
    char_model = fit_character_model(documents)
    shared_char_model = WorkerSingleton(spark, CharacterModel, *char_model)

    def deobfuscate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, BYTES_PER_PORTION):
            yield batch.set_column(
                0, "text", deobfuscate_texts(batch["text"], shared_char_model.get())
            )

    # Deduplicate, or every word of a heavily duplicated toxic text would be learned as a marker.
    sample = (
        sample_labelled_documents(documents, labels, max_training_rows)
        .select("text", "label")
        .distinct()
    )
    sample = stash(sample.mapInArrow(deobfuscate_batches, "text string, label int"))
    bytes_by_label = dict(
        sample.groupBy("label").agg(F.sum(F.octet_length("text"))).collect()
    )
    toxic_share = min(
        max(bytes_by_label.get(1, 0) / max(sum(bytes_by_label.values()), 1), 0.01), 0.8
    )
    markers = _drop_spurious_markers(
        _select_top_markers(sample, toxic_share, max_markers), sample, toxic_share
    )
    lexicon = WorkerSingleton(spark, _Lexicon, markers, toxic_share)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            features = lexicon.get().evidence(
                _words(*to_code_points(batch["text"])), batch["label"].to_numpy()
            )
            yield pa.record_batch(
                {"evidence": list(np.column_stack([features, batch["label"]]))}
            )

    examples = sorted(
        row.evidence
        for row in sample.mapInArrow(
            extract_features, "evidence array<double>"
        ).collect()
    )
    return ToxicityModel(
        char_model, markers, toxic_share, _fit_weights(np.array(examples))
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and a `score` from 0 to 1 that depends only on its full text.

    Null or empty text scores the same as text with no markers. Every row is scored, including duplicates and rows with
    a null id. Other columns are ignored. Empty input gives empty output.
    """
    return select_texts(documents).select(
        "doc_id", _score(documents, model).alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep rows that score below `threshold`, preserving all columns. Requires no shuffle."""
    return documents.filter(_score(documents, model) < threshold)


def _score(documents: DataFrame, model: ToxicityModel) -> Column:
    char_model = WorkerSingleton(
        documents.sparkSession, CharacterModel, *model.spelling
    )
    lexicon = WorkerSingleton(
        documents.sparkSession, _Lexicon, model.markers, model.toxic_share
    )
    weights = model.weights

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes(
            [pa.record_batch({"text": texts})], BYTES_PER_PORTION
        )
        word_batches = (
            _words(
                *deobfuscate_code_points(
                    *to_code_points(batch["text"]), char_model.get()
                )
            )
            for batch in batches
        )
        features = np.concatenate(
            [lexicon.get().evidence(words) for words in word_batches]
        )
        return pa.array(sigmoid((features * weights).sum(axis=1)))

    return score_texts(text_or_empty())


class _Lexicon:
    """Looks up toxicity markers in a batch of tokenized texts."""

    def __init__(self, markers: pa.Table, toxic_share: float):
        markers = markers.sort_by("term")
        self._terms, self._toxic, self._clean = (
            markers[name].to_numpy() for name in ("term", "toxic", "clean")
        )
        self._toxic_share = toxic_share
        self._sieve = np.zeros(1 << PREFILTER_BITS, bool)
        self._sieve[self._terms >> (64 - PREFILTER_BITS)] = True

    def evidence(self, words: Words, labels: np.ndarray | None = None) -> np.ndarray:
        """Return features per text: an intercept, the top distinct marker strengths, and log total strength and density.

        Pass `labels` for training texts to exclude each text's own votes (leave-one-out), so it is treated as unseen.
        """
        text_idx, word_idx, marker_idx = self._occurrences(words)
        toxic = self._toxic[marker_idx]
        clean = self._clean[marker_idx]
        if labels is not None:
            group_ids, _, votes = _group_term_occurrences(
                text_idx, marker_idx, words.hashes[word_idx]
            )
            toxic = toxic - votes[group_ids] * labels[text_idx]
            clean = clean - votes[group_ids] * (1 - labels[text_idx])
        log_odds = _marker_log_odds(toxic, clean, self._toxic_share)
        strength = sigmoid(log_odds) * (log_odds >= MIN_LOG_ODDS)

        # Count each word once, using its strongest form.
        starts = np.flatnonzero(changes(word_idx))
        text_idx = text_idx[starts]
        word_hashes = words.hashes[word_idx[starts]]
        strength = np.maximum.reduceat(strength, starts)
        total_strength = np.bincount(text_idx, strength, len(words.counts))

        order = np.lexsort([word_hashes, -strength, text_idx])
        order = order[changes(text_idx[order], word_hashes[order])]
        text_idx = text_idx[order]
        strength = strength[order]
        rank = np.arange(len(text_idx)) - np.searchsorted(text_idx, text_idx)
        top_strengths = np.zeros((len(total_strength), TOP_K_MARKERS))
        top_strengths[text_idx[rank < TOP_K_MARKERS], rank[rank < TOP_K_MARKERS]] = (
            strength[rank < TOP_K_MARKERS]
        )
        density = 100 * total_strength / np.maximum(words.counts, 1)
        return np.column_stack(
            [
                np.ones(len(total_strength)),
                top_strengths,
                np.log1p(total_strength),
                np.log1p(density),
            ]
        )

    def leading_terms(self, words: Words) -> np.ndarray:
        """Return the markers that reach `LEADING_SHARE` of the highest support in at least one text."""
        text_idx, _, marker_idx = self._occurrences(words)
        support = (
            _marker_log_odds(
                self._toxic[marker_idx], self._clean[marker_idx], self._toxic_share
            )
            - MARKER_LOG_ODDS
        )
        max_support = np.zeros(len(words.counts))
        np.maximum.at(max_support, text_idx, support)
        return self._terms[
            np.unique(marker_idx[support >= LEADING_SHARE * max_support[text_idx]])
        ]

    def _occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text, word and marker indices of each word form that matches a marker, in word order."""
        terms = _terms(words)
        word_idx, form_idx = np.nonzero(
            self._sieve[terms >> (64 - PREFILTER_BITS)] & (terms != NO_TERM)
        )
        marker_idx = np.minimum(
            np.searchsorted(self._terms, terms[word_idx, form_idx]),
            len(self._terms) - 1,
        )
        is_match = self._terms[marker_idx] == terms[word_idx, form_idx]
        return (
            np.searchsorted(words.bounds, word_idx[is_match], "right") - 1,
            word_idx[is_match],
            marker_idx[is_match],
        )


def _words(code_points: np.ndarray, offsets: np.ndarray) -> Words:
    return Words.between_blanks(lookup_code_points(LETTER_BYTES, code_points), offsets)


def _terms(words: Words) -> np.ndarray:
    """Hash each word, its stem and its proper prefixes (`NO_TERM` if too short) into one row, with the low bit cleared."""
    terms = np.full((len(words.hashes), 2 + len(PREFIX_LENGTHS)), NO_TERM, np.uint64)
    terms[:, 0] = words.hashes
    terms[:, 1] = mix64(
        hash_spans(words.data, words.starts, np.minimum(words.lengths, STEM_LENGTH))
    )
    for form_idx, prefix_length in enumerate(PREFIX_LENGTHS, start=2):
        word_idx = np.flatnonzero(words.lengths > prefix_length)
        terms[word_idx, form_idx] = mix64(
            hash_spans(
                words.data,
                words.starts[word_idx],
                np.full(len(word_idx), prefix_length),
            ),
            form_idx,
        )
    return terms.view(np.int64) & -2


def _group_term_occurrences(
    text_idx: np.ndarray, terms: np.ndarray, word_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group by text and term. Return each occurrence's group id, and each group's first index and capped vote count."""
    group_keys = mix64(mix64(text_idx.astype(np.uint64)) + terms.astype(np.uint64))
    _, first_idx, group_ids = np.unique(
        group_keys, return_index=True, return_inverse=True
    )
    _, distinct_idx = np.unique(group_keys + word_hashes, return_index=True)
    return (
        group_ids,
        first_idx,
        np.minimum(np.bincount(group_ids[distinct_idx]), MAX_VOTES),
    )


def _marker_log_odds(
    toxic_votes: Counts, clean_votes: Counts, toxic_share: float
) -> Counts:
    """Return the log-odds that a term is a marker rather than neutral, given its toxic and clean vote counts."""
    toxic_weight = math.log(MARKER_PURITY / toxic_share)
    clean_weight = math.log((1 - MARKER_PURITY) / (1 - toxic_share))
    return MARKER_LOG_ODDS + toxic_votes * toxic_weight + clean_votes * clean_weight


def _labelled_votes(batch: pa.RecordBatch) -> np.ndarray:
    """Return one term hash per vote, with the text's label packed into the lowest bit."""
    words = _words(*to_code_points(batch["text"]))
    terms = _terms(words)
    word_idx, form_idx = np.nonzero(terms != NO_TERM)
    text_idx = offsets_to_segment_ids(words.bounds)[word_idx]
    term_hashes = terms[word_idx, form_idx]
    _, first_idx, votes = _group_term_occurrences(
        text_idx, term_hashes, words.hashes[word_idx]
    )
    return np.repeat(
        term_hashes[first_idx] | batch["label"].to_numpy()[text_idx[first_idx]], votes
    )


def _select_top_markers(
    sample: DataFrame, toxic_share: float, max_markers: int
) -> pa.Table:
    def count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, BYTES_PER_TALLY):
            terms, counts = count_keys(
                map(_labelled_votes, split_batches_by_bytes([batch]))
            )
            yield pa.record_batch(
                {
                    "term": terms & -2,
                    "toxic": counts * (terms & 1),
                    "clean": counts * (~terms & 1),
                }
            )

    partial_counts = sample.mapInArrow(count_votes, "term long, toxic long, clean long")
    term_counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    max_log_odds = _marker_log_odds(
        F.col("toxic"), F.greatest(F.col("clean") - MAX_VOTES, F.lit(0)), toxic_share
    )
    return (
        term_counts.filter(max_log_odds >= MIN_LOG_ODDS)
        .orderBy(max_log_odds.desc(), "term")
        .limit(max_markers)
        .toArrow()
    )


def _drop_spurious_markers(
    markers: pa.Table, sample: DataFrame, toxic_share: float
) -> pa.Table:
    """Drop terms that only co-occur with much stronger markers, such as rare words in near-duplicates of an insult."""
    lexicon = WorkerSingleton(sample.sparkSession, _Lexicon, markers, toxic_share)

    def find_leading_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            yield pa.record_batch(
                {
                    "term": lexicon.get().leading_terms(
                        _words(*to_code_points(batch["text"]))
                    )
                }
            )

    leading_terms = (
        sample.filter("label = 1")
        .mapInArrow(find_leading_terms, "term long")
        .distinct()
        .toArrow()
    )
    return markers.filter(
        np.isin(markers["term"].to_numpy(), leading_terms["term"].to_numpy())
    )


def _fit_weights(examples: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression with Newton's method. Each row holds the features followed by the label."""
    weights = np.zeros(TOP_K_MARKERS + 3)
    if not len(examples) or not examples[:, -1].any():
        weights[0] = MARKER_LOG_ODDS
        return weights
    features = examples[:, :-1]
    labels = examples[:, -1]
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + RIDGE * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + RIDGE * weights
        )
    return weights
