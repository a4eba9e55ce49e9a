"""Tests for sharding: each row is assigned once, duplicates are co-located, and bytes, tokens and rows are balanced."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from stumpline.llm import queries
from stumpline.llm.sharding import assign_shards, shard_documents, write_shards
from stumpline.session import with_settings
from tests.llm.corpus import frame, make_edge_case_rows, prose, read_table_rows
from tests.support.compare import assert_same_rows


def assert_contiguous_slots(assignments):
    for _, slots in assignments.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def compute_shard_imbalance(assignments):
    """Return the maximum relative deviation from the mean shard load for bytes, tokens and rows."""
    loads = (
        assignments.assign(rows=1).groupby("shard")[["size", "tokens", "rows"]].sum()
    )
    return (loads / loads.mean() - 1).abs().max().tolist()


def test_dot_product_heuristic_pairs_complementary_loads():
    loads = np.array([[4, 1, 1], [4, 1, 1], [1, 4, 1], [1, 4, 1]], float)
    for seed in range(5):
        shards = assign_shards(loads, np.full((2, 3), 10.0), seed)
        assert shards[0] != shards[1] and shards[2] != shards[3]


def test_query_balances_shards_and_colocates_duplicates(spark, sample):
    assignments = queries.balanced_shards(spark, sample).toPandas()
    rows = read_table_rows(sample, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in rows
    ]
    assert_same_rows(
        assignments[["doc_id", "size", "text_crc32"]].to_numpy().tolist(), expected
    )
    assert (
        set(assignments["shard"]) == set(range(40))
        and compute_shard_imbalance(assignments)[0] < 0.02
    )
    assert assignments.groupby("text_crc32")["shard"].nunique().max() == 1
    assert_contiguous_slots(assignments)


def test_balances_skewed_input_and_splits_only_oversized_group(spark, as_if_large):
    row_id = F.col("id")
    unique_text = F.concat(
        row_id.cast("string"),
        F.repeat(F.when(row_id % 5 < 2, " a").otherwise("bb"), row_id % 61),
    )
    text = (
        F.when(row_id % 3 == 0, "the same text " * 4)
        .when(row_id % 50 == 1, "another that is common")
        .otherwise(unique_text)
    )
    documents = spark.range(60_000).select(row_id.alias("doc_id"), text.alias("text"))
    assignments = (
        shard_documents(documents, 8, carry=["text"], groups_per_lane=2000)
        .select("*", "carried.text")
        .toPandas()
    )
    assert (
        sorted(assignments["doc_id"]) == list(range(60_000))
        and max(compute_shard_imbalance(assignments)) < 0.01
    )
    shards_per_text = assignments.groupby("text")["shard"].nunique()
    assert shards_per_text[shards_per_text > 1].to_dict() == {"the same text " * 4: 8}
    assert_contiguous_slots(assignments)


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    documents = frame(spark, make_edge_case_rows())
    write_shards(documents, str(tmp_path / "shards"), 3)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written.select("document.*"), documents)
    assert_contiguous_slots(written.select("shard", "slot").toPandas())


def test_sharding_with_duplicate_rows_does_not_depend_on_partitioning(spark):
    documents = frame(
        spark, [*((n, prose(n, n % 40)) for n in range(200)), *[(None, None)] * 2000]
    )
    assignments = shard_documents(documents, 4)
    with with_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(shard_documents(documents.repartition(5), 4), assignments)
    assert max(compute_shard_imbalance(assignments.toPandas())) < 0.05


def test_handles_empty_input(spark):
    assert shard_documents(frame(spark, []), 4).collect() == []
