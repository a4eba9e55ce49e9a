"""Near-duplicate detection: SuperMinHash signatures, LSH banding, exact Jaccard verification, and union-find.

Candidate pairs are never materialised. Documents with identical shingle sets are deduplicated first. All buckets with
the same minimum id (the pivot) are then merged into one neighbourhood, so a text is shuffled a few times rather than
once per band or per candidate. A task compares the texts in one tile, a bounded subset of a neighbourhood, and emits
only the edges that merge components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stumpline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    mix64,
    split_batches_by_bytes,
    ranges,
    sum_segments,
)
from stumpline.llm.frames import salted_join_groups, select_texts, exclude_keys
from stumpline.llm.key_filter import BloomFilter
from stumpline.llm.signatures import (
    MAX_SLOTS,
    hash_bands,
    choose_band_width,
    super_min_hash,
)
from stumpline.llm.words import Words
from stumpline.scale.components import find_connected_components, with_component
from stumpline.scale.scratch import stash

# A document's size within a block is its shingle count divided by this value, rounded up.
SHINGLES_PER_SIZE_UNIT = 512
# Near-duplicates almost always match one of the first few candidates, so the rest of that component can be skipped.
INITIAL_ATTEMPTS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two documents are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `threshold`. The signature's `slots` are split into the widest bands whose false negative rate at the
    threshold is at most `miss_rate`; the rate is far lower for more similar pairs. A block holds about `block_places`
    size units and a tile holds at most two blocks, which bounds task memory without affecting the results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    slots: int = MAX_SLOTS
    miss_rate: float = 1e-5
    block_places: int = 512

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.block_places) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "shingle_words and block_places must be positive, and threshold above 0 and at most 1"
            )
        if not 0 < self.slots <= MAX_SLOTS:
            raise ValueError(f"slots must be between 1 and {MAX_SLOTS}")

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the component's minimum id) and `kept` for each row.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle size yields one shingle.
    Null or blank text yields none and never matches. Long texts are not truncated, and every edge is verified on
    the full shingle sets. A document is kept if its id equals its component id.

    Rows that share an id each produce an output row, but count as one document with the edges of all their texts.
    Rows with a null id never match and are kept. Other columns are ignored, and empty input gives empty output.
    """
    texts = select_texts(documents)
    sketches = stash(_compute_sketches(texts, similarity))
    labelled = with_component(
        sketches,
        _find_component_roots(texts, sketches, similarity),
        "doc_id",
        "component_id",
    )
    return labelled.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all their columns."""
    texts = select_texts(documents)
    roots = _find_component_roots(
        texts, stash(_compute_sketches(texts, similarity)), similarity
    )
    return exclude_keys(
        documents, F.col("doc_id").cast("long"), stash(roots.selectExpr("node AS key"))
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, a 128-bit `fingerprint` of its shingle set, and one LSH bucket per band."""
    band_width = choose_band_width(
        similarity.slots, similarity.threshold, similarity.miss_rate
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            shingles, offsets = Words.of(batch["text"]).shingle_sets(
                similarity.shingle_words
            )
            hash_sums = np.column_stack(
                [
                    sum_segments(shingles, offsets),
                    sum_segments(mix64(shingles), offsets),
                ]
            )
            buckets = hash_bands(
                super_min_hash(shingles, offsets, similarity.slots), band_width
            )
            row_offsets = np.arange(len(batch) + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "fingerprint": to_binary_array(hash_sums.ravel(), 2 * row_offsets),
                    "buckets": to_list_array(
                        buckets.ravel(), buckets.shape[1] * row_offsets
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, fingerprint binary, buckets array<long>",
    )


def _find_component_roots(
    texts: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `node` and `root` for each id that is not the minimum of its component."""
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    unique_sets = stash(
        valid_sketches.groupBy("fingerprint", "n_shingles").agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.any_value("buckets").alias("buckets"),
        )
    )
    duplicate_sets = unique_sets.filter("copies > 1").select(
        "fingerprint", "first_id", "copies"
    )
    duplicates = salted_join_groups(
        valid_sketches.select("fingerprint", "doc_id"),
        duplicate_sets,
        ["fingerprint"],
        "copies",
    )

    members = stash(_build_neighbourhoods(unique_sets, similarity.block_places))
    candidate_texts = BloomFilter.of(members, F.xxhash64("doc_id")).keep(
        texts, F.xxhash64("doc_id")
    )
    member_texts = stash(candidate_texts.filter("doc_id IS NOT NULL").distinct())

    edges = _find_edges_in_tiles(_build_block_tiles(members), member_texts, similarity)
    roots = find_connected_components(
        edges.union(duplicates.select("doc_id", "first_id")), [], "node", "root"
    )
    multi_block_members = members.filter("blocks > 1")
    if multi_block_members.isEmpty():
        return roots
    linkable_ids = _find_linkable_ids(
        member_texts.join(multi_block_members, "doc_id", "left_semi"), similarity
    )
    multi_block_members = multi_block_members.join(linkable_ids, "doc_id", "left_semi")
    tiles = _build_cross_block_tiles(
        stash(with_component(multi_block_members, roots, "doc_id", "label")),
        similarity.block_places,
    )
    cross_edges = stash(_find_edges_in_tiles(tiles, member_texts, similarity))
    return (
        roots
        if cross_edges.isEmpty()
        else find_connected_components(
            roots.unionByName(cross_edges), [], "node", "root"
        )
    )


def _build_neighbourhoods(unique_sets: DataFrame, block_size: int) -> DataFrame:
    """Return each member's `pivot`, `doc_id`, size (`places`) and the number of `blocks` in its neighbourhood."""
    size_units = F.ceil(F.col("n_shingles") / SHINGLES_PER_SIZE_UNIT)
    entries = unique_sets.select(
        F.col("first_id").alias("doc_id"),
        size_units.alias("places"),
        F.explode("buckets").alias("bucket"),
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("entries")
    )
    shared_buckets = stash(buckets.filter("entries > 1"))
    candidates = BloomFilter.of(shared_buckets, F.col("bucket")).keep(
        entries, F.col("bucket")
    )
    members = stash(
        salted_join_groups(candidates, shared_buckets, ["bucket"], "entries")
        .select("pivot", "doc_id", "places")
        .distinct()
    )
    sizes = members.groupBy("pivot").agg(
        F.count("*").alias("members"),
        _count_blocks(F.sum("places"), F.count("*"), block_size).alias("blocks"),
    )
    with_block_counts = salted_join_groups(
        members, stash(sizes.filter("blocks > 1")), ["pivot"], "members", "left"
    )
    return with_block_counts.drop("members").fillna(1, ["blocks"])


def _count_blocks(total_size: Column, member_count: Column, block_size: int) -> Column:
    return F.least(F.ceil(total_size / block_size), F.ceil(member_count / 2))


def _build_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, each including the pivot. Single-block neighbourhoods need no further pass."""
    assigned_block = F.array(F.pmod(F.xxhash64("doc_id"), "blocks"))
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    block = F.explode(
        F.when(F.col("doc_id") == F.col("pivot"), all_blocks).otherwise(assigned_block)
    )
    assignments = members.select("pivot", "doc_id", block.alias("block"))
    return assignments.select(
        F.array("pivot", "block").alias("tile"),
        "doc_id",
        F.col("doc_id").alias("label"),
    )


def _find_linkable_ids(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ids of texts with few enough unshared shingles that they could still reach the threshold.

    This prunes neighbourhoods whose members share only a common passage, before their blocks are paired.
    """

    @F.arrow_udf("array<long>")
    def compute_shingle_sets(text_array: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes([pa.record_batch({"text": text_array})])
        batch_sets = (
            Words.of(batch["text"]).shingle_sets(similarity.shingle_words)
            for batch in batches
        )
        return pa.concat_arrays(
            [
                to_list_array(shingles.view(np.int64), offsets)
                for shingles, offsets in batch_sets
            ]
        )

    shingle_sets = stash(
        texts.select("doc_id", compute_shingle_sets("text").alias("shingles"))
    )
    slack = 1 - similarity.exact_threshold
    budgets = shingle_sets.selectExpr(
        "doc_id",
        f"size(shingles) * {slack.numerator}L div {slack.denominator} AS spare",
    )
    by_shingle = shingle_sets.select(
        "doc_id", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unshared = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
    ).filter("holders = 1")
    budget_deltas = budgets.withColumn("texts", F.lit(1)).union(
        unshared.select("doc_id", F.lit(-1), F.lit(0))
    )
    # Texts that share an id cannot be checked against their budgets separately, so such ids are never pruned.
    return (
        budget_deltas.groupBy("doc_id")
        .agg(F.expr("sum(spare) >= 0 OR sum(texts) > 1 AS able"))
        .filter("able")
    )


def _build_cross_block_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles covering every pair of neighbourhood members whose component `label` still differs.

    Members of the largest component need no comparison with each other. The remaining members go in the first blocks,
    and only those blocks are paired with all blocks. A neighbourhood with a single component produces no tiles.
    """
    components = members.groupBy("pivot", "label").agg(
        F.sum("places").alias("places"), F.count("*").alias("members")
    )
    largest = F.max(F.struct("places", "members", "label"))
    minor_size = F.sum("places") - largest["places"]
    minor_count = F.sum("members") - largest["members"]
    layouts = components.groupBy("pivot").agg(
        F.sum("members").alias("members"),
        largest["label"].alias("main_label"),
        _count_blocks(largest["places"], largest["members"], block_size).alias(
            "main_blocks"
        ),
        _count_blocks(minor_size, minor_count, block_size).alias("stray_blocks"),
    )
    is_minor = F.col("label") != F.col("main_label")
    id_hash = F.xxhash64("doc_id")
    minor_blocks = F.col("stray_blocks")
    main_blocks = F.col("main_blocks")
    block = F.when(is_minor, F.pmod(id_hash, minor_blocks)).otherwise(
        minor_blocks + F.pmod(id_hash, main_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0), minor_blocks + F.when(is_minor, main_blocks).otherwise(0) - 1
    )
    assignments = salted_join_groups(
        members, stash(layouts.filter(minor_blocks > 0)), ["pivot"], "members"
    ).select(
        "pivot",
        "doc_id",
        "label",
        block.alias("block"),
        F.explode(paired_blocks).alias("partner"),
    )
    tile = F.array("pivot", F.least("block", "partner"), F.greatest("block", "partner"))
    return assignments.select(tile.alias("tile"), "doc_id", "label")


def _find_edges_in_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return spanning edges (`node`, `root`) between the labels of the near-duplicates in each tile."""
    threshold = similarity.exact_threshold

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches_by_bytes(batches)
            for row in zip(*batch.to_pydict().values())
        )
        for _, tile in groupby(rows, lambda row: row[0]):
            _, labels, tile_texts = zip(*tile)
            shingle_sets = Words.of(
                pa.array(tile_texts, pa.large_string())
            ).shingle_sets(similarity.shingle_words)
            if edges := list(
                _find_spanning_edges(np.array(labels), *shingle_sets, threshold)
            ):
                yield pa.record_batch(
                    [pa.array(nodes, pa.int64()) for nodes in zip(*edges)],
                    ["node", "root"],
                )

    joined = tiles.join(texts, "doc_id").select("tile", "label", "text")
    return (
        joined.repartition("tile")
        .sortWithinPartitions("tile", "label")
        .mapInArrow(verify_tiles, "node long, root long")
    )


def _find_spanning_edges(
    labels: np.ndarray, shingles: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Run union-find over one tile's shingle sets, yielding the two labels merged by each union.

    A pair is skipped if it is already connected, or if either set shares too few shingles with the rest of the tile.
    """
    sizes = np.diff(offsets)
    _, shingle_ids, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    shared_counts = sum_segments(is_shared, offsets)
    shingle_ids = shingle_ids[is_shared]
    starts = lengths_to_offsets(shared_counts)
    last_seen_in = np.full(len(doc_freqs), -1)

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return (overlap > 0) & (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )

    for i in range(1, len(labels)):
        last_seen_in[shingle_ids[starts[i] : starts[i + 1]]] = i
        is_candidate = meets_threshold(
            np.minimum(shared_counts[:i], shared_counts[i]), sizes[:i] + sizes[i]
        )
        for candidates in np.split(np.flatnonzero(is_candidate), [INITIAL_ATTEMPTS]):
            candidates = candidates[labels[candidates] != labels[i]]
            if len(candidates):
                in_intersection = (
                    last_seen_in[
                        shingle_ids[
                            ranges(starts[candidates], shared_counts[candidates])
                        ]
                    ]
                    == i
                )
                overlap = sum_segments(
                    in_intersection, lengths_to_offsets(shared_counts[candidates])
                )
                for label in np.unique(
                    labels[
                        candidates[
                            meets_threshold(overlap, sizes[candidates] + sizes[i])
                        ]
                    ]
                ):
                    yield int(labels[i]), int(label)
                    labels[labels == labels[i]] = label
