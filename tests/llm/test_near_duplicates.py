"""Test near-duplicate detection against an all-pairs comparison, and signatures against sequential SuperMinHash."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from stumpline.llm import queries, signatures
from stumpline.llm.arrays import lengths_to_offsets
from stumpline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    replace_words,
    frame,
    make_edge_case_rows,
    prose,
    read_table_rows,
)
from tests.support.compare import assert_same_rows


def reference_near_duplicates(rows, width, threshold):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    component = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, set_a), (id_b, set_b) in combinations(
        [entry for entry in shingle_sets if entry[0] is not None and entry[1]], 2
    ):
        if component[id_a] != component[id_b] and (overlap := len(set_a & set_b)):
            if Fraction(overlap, len(set_a) + len(set_b) - overlap) >= Fraction(
                str(threshold)
            ):
                min_root, max_root = sorted([component[id_a], component[id_b]])
                component = {
                    doc_id: min_root if root == max_root else root
                    for doc_id, root in component.items()
                }
    return [
        (doc_id, len(shingles), component[doc_id], component[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def sequential_signature(elements, num_slots):
    signature = [signatures.EMPTY_SLOT] * num_slots
    for element in elements:
        permutation = list(range(num_slots))
        for rank in range(num_slots):
            (swap_idx,), (value,) = signatures.draw_shuffle_step(
                np.array([element]), rank, num_slots
            )
            permutation[rank], permutation[swap_idx] = (
                permutation[swap_idx],
                permutation[rank],
            )
            signature[permutation[rank]] = min(signature[permutation[rank]], value)
    return signature


def test_early_termination_does_not_change_signatures(monkeypatch):
    monkeypatch.setattr(signatures, "ELEMENTS_AT_ONCE", 64)
    sizes = [0, 1, 2, 30, 0, 200, 7]
    elements = np.random.default_rng(0).integers(
        2**64, size=sum(sizes), dtype=np.uint64
    )
    expected = [
        sequential_signature(doc_elements, 32)
        for doc_elements in np.split(elements, np.cumsum(sizes)[:-1])
    ]
    assert (
        signatures.super_min_hash(elements, lengths_to_offsets(sizes), 32).tolist()
        == expected
    )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    num_pairs, num_slots = 2000, 256
    elements = np.random.default_rng(0).integers(
        2**64, size=(num_pairs, 40), dtype=np.uint64
    )
    sides = elements[:, 3:], elements[:, :37]
    sigs_a, sigs_b = (
        signatures.super_min_hash(
            side.ravel(), lengths_to_offsets([37] * num_pairs), num_slots
        )
        for side in sides
    )
    estimates = (sigs_a == sigs_b).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.85, abs=0.002)
        and estimates.var() < 0.65 * 0.85 * 0.15 / num_slots
    )
    band_width = signatures.choose_band_width(num_slots, 0.85, 1e-5)
    assert (
        (
            signatures.hash_bands(sigs_a, band_width)
            == signatures.hash_bands(sigs_b, band_width)
        )
        .any(axis=1)
        .all()
    )


def test_edge_cases_transitive_matches_and_threshold_boundary(spark, as_if_large):
    edit_chain = [prose(1, 200)]
    for step in range(12):
        edit_chain.append(replace_words(edit_chain[-1], 4, step))
    words = [f"w{n}" for n in range(22)]
    rows = [
        *make_edge_case_rows(),
        *((100 - step, text) for step, text in enumerate(edit_chain)),
        (1, " ".join(words)),
        (2, "\n".join(words[:19]).upper()),
        (3, " ".join(words[4:])),
        (4, replace_words(prose(-5, 60_000), 500, 0)),
        (5, prose(-5, 30_000) + " " + prose(6, 30_000)),
        (6, "Two  WORDS"),
        (7, prose(8002, 30)),
        (8, prose(9001, 30)),
    ]
    expected = reference_near_duplicates(rows, 3, 0.85)
    assert {(2, 17, 1, False), (3, 16, 3, True), (100, 198, 88, False)} <= set(expected)
    assert_same_rows(
        find_near_duplicates(frame(spark, rows), SimilarityConfig(3, 0.85)), expected
    )


def test_finds_cross_block_matches_in_large_cluster_near_threshold(spark, as_if_large):
    base = prose(2, 150)
    variants = [replace_words(base, n % 7, n) for n in range(150)]
    rows = list(
        enumerate(
            [
                *variants,
                *(replace_words(text, 2, n + 500) for n, text in enumerate(variants)),
                *[base] * 150,
            ]
        )
    )
    expected = reference_near_duplicates(rows, 5, 0.8)
    assert 20 < sum(is_canonical for *_, is_canonical in expected) < 200
    assert_same_rows(
        find_near_duplicates(frame(spark, rows), SimilarityConfig(block_places=16)),
        expected,
    )


def test_finds_pairs_that_share_only_an_oversized_bucket(spark):
    """With one signature slot, nearly all texts hash to one LSH bucket, and no other band can produce a pair."""
    shared_prefix = prose(3, 2000)
    rows = [(n, f"{shared_prefix} own{n // 2}" + " more" * (n % 2)) for n in range(40)]
    config = SimilarityConfig(threshold=0.9994, slots=1, block_places=16)
    expected = reference_near_duplicates(rows, 5, 0.9994)
    assert sum(is_canonical for *_, is_canonical in expected) == 20
    assert_same_rows(find_near_duplicates(frame(spark, rows), config), expected)


def test_finds_all_pairs_when_shared_prefix_skews_buckets(spark):
    shared_prefix = prose(4, 60)
    rows = [(n, f"{shared_prefix} {prose(n + 10, 5 + n % 20)}") for n in range(200)]
    rows += [(200 + n, f"{text} more") for n, text in rows[:20]] + [
        (7, rows[19][1] + " other")
    ]
    assert_same_rows(
        find_near_duplicates(frame(spark, rows), SimilarityConfig(block_places=8)),
        reference_near_duplicates(rows, 5, 0.8),
    )


def test_keeps_one_document_per_cluster(spark, as_if_large):
    expected = [
        (1, prose(1, 200)),
        (3, prose(3, 200)),
        (None, prose(1, 200)),
        (5, None),
        (6, ""),
    ]
    rows = [*expected, (2, replace_words(prose(1, 200), 2, 0)), (4, prose(3, 200))]
    assert_same_rows(drop_near_duplicates(frame(spark, rows)), frame(spark, expected))


def test_empty_input(spark):
    assert find_near_duplicates(frame(spark, [])).collect() == []


def test_query_matches_reference_on_sample(spark, sample):
    expected = reference_near_duplicates(
        read_table_rows(sample, "documents", "doc_id", "text"), 3, 0.85
    )
    assert_same_rows(queries.near_duplicates(spark, sample), expected)
