"""Test that the shared DataFrame helpers balance skewed groups across partitions without losing rows."""

import numpy as np
from pyspark.sql import functions as F

from stumpline.llm.frames import salted_join_groups, with_random_positions
from stumpline.llm.key_filter import BloomFilter, may_contain


def max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(20_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    joined_df = salted_join_groups(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "count"
    )
    assert (
        joined_df.count() == 20_000
        and joined_df.where("count = 10000").count() == 10_000
    )
    assert max_partition_fraction(joined_df) < 0.3


def test_single_group_is_numbered_across_partitions(spark, as_if_large):
    numbered_df = with_random_positions(
        spark.range(20_000).selectExpr("id", "id div 20000 AS lot"),
        "lot",
        1,
        ["id"],
        "at",
    )
    pdf = numbered_df.select("at", F.spark_partition_id().alias("task")).toPandas()
    assert (
        sorted(pdf["at"]) == list(range(20_000))
        and pdf["task"].value_counts(normalize=True).max() < 0.3
    )


def test_bloom_filter_has_no_false_negatives_and_matches_task_side_lookup(spark):
    hashes_df = spark.range(200_000).select("id", F.xxhash64("id").alias("hash"))
    bloom = BloomFilter.of(hashes_df.where("id < 100000"), F.col("hash"))
    matched_ids = sorted(
        bloom.keep(hashes_df, F.col("hash")).toArrow()["id"].to_pylist()
    )
    assert matched_ids[:100_000] == list(range(100_000)) and len(matched_ids) < 100_020
    assert (
        may_contain(
            bloom.for_tasks().value,
            hashes_df.toArrow()["hash"].to_numpy().view(np.uint64),
        ).tolist()
        == matched_ids
    )
