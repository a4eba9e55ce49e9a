"""Tests that the utilities for large and skewed data match native Spark results and split hot keys across tasks."""

from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stumpline import MatchTables
from stumpline.operators.context import (
    join_via_overs,
    with_inning_id,
    with_match_columns,
    with_match_id,
)
from stumpline.operators.lookups import join_on_foreign_key
from stumpline.scale.components import find_connected_components
from stumpline.scale.ordered import SLICE_COLUMN, OrderedGroups
from stumpline.scale.scratch import new_scratch_path, get_checkpoint_dir
from stumpline.scale.sizing import is_small, ensure_parallelism
from stumpline.scale.skew import (
    ROWS_PER_KEY_CONF,
    find_hot_keys,
    salted_join,
    splittable_join,
)
from stumpline.session import with_settings
from tests.support.compare import assert_same_rows

NUM_ROWS = 30_000


@pytest.fixture
def lopsided(spark, as_if_large):
    """Return skewed data: 50% of rows have key 0 and 10% a null key. Values are nullable with many ties."""
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 > 1 THEN id % 1000 END AS key",
        "nullif(least(pmod(hash(id), 9), 4), 0) AS value",
    )


def max_group_fraction(df, column):
    return df.groupBy(column).count().agg(F.max("count")).first()[0] / NUM_ROWS


def test_hot_key_is_split_across_slices(lopsided):
    assert (
        max_group_fraction(
            OrderedGroups.of(lopsided, ["key"], ["id"]).frame, SLICE_COLUMN
        )
        < 0.2
    )


def test_running_and_moving_sums_match_window_functions(lopsided):
    window = Window.partitionBy("key").orderBy("id")
    groups = OrderedGroups.of(lopsided, ["key"], ["id"]).with_running_sums(
        number=F.lit(1), total=F.col("id")
    )
    expected_cols = (
        F.row_number().over(window),
        F.sum("id").over(window),
        F.sum("id").over(window.rowsBetween(-4, 0)),
    )
    assert_same_rows(
        groups.moving_sums("number", 5, recent=F.col("id")),
        lopsided.select("*", *expected_cols),
    )


def test_group_sums_match_window_functions(lopsided):
    groups = OrderedGroups.of(lopsided, ["key"], ["id"]).with_group_sums(
        total=F.col("id"), nothing=F.lit(0)
    )
    assert_same_rows(
        groups.rows,
        lopsided.select("*", F.sum("id").over(Window.partitionBy("key")), F.lit(0)),
    )


def test_neighbours_match_lag_and_lead(lopsided):
    window = Window.partitionBy("key").orderBy("id")
    value = F.struct("id", "value")
    assert_same_rows(
        OrderedGroups.of(lopsided, ["key"], ["id"])
        .with_neighbours("id", "value")
        .rows.collect(),
        lopsided.select(
            "*", F.lag(value).over(window), F.lead(value).over(window)
        ).collect(),
    )


def test_ties_share_a_rank_across_slices(lopsided):
    sort_order = F.desc_nulls_first("value")
    assert_same_rows(
        OrderedGroups.of(lopsided, ["key"], [sort_order, "id"])
        .with_rank("rank", ["value"])
        .rows,
        lopsided.select(
            "*", F.rank().over(Window.partitionBy("key").orderBy(sort_order))
        ),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_native_join_and_balances_partitions(spark, lopsided, how):
    lookup = spark.range(900).selectExpr("id AS key", "string(id) AS name")
    with with_settings(spark, {ROWS_PER_KEY_CONF: "200"}):
        hot_keys = find_hot_keys(lopsided, "key")
    assert hot_keys == {0: 75}
    joined = salted_join(lopsided, lookup, "key", hot_keys, how)
    assert_same_rows(joined, lopsided.join(lookup, "key", how))
    assert (
        max_group_fraction(joined.withColumn("task", F.spark_partition_id()), "task")
        < 0.25
    )


def test_player_key_skewed_in_any_role_is_spread_across_partitions(spark, lopsided):
    deliveries = lopsided.selectExpr(
        "id AS batter_id", "key AS bowler_id", "id AS non_striker_id"
    )
    player_refs = deliveries.selectExpr("batter_id", "bowler_id AS player")
    players = spark.range(NUM_ROWS).toDF("player")
    tables = MatchTables.of(deliveries=deliveries)
    with with_settings(spark, {ROWS_PER_KEY_CONF: "200"}):
        joined = join_on_foreign_key(
            tables, player_refs, "deliveries.batter_id", players, "left", key="player"
        )
    assert (
        max_group_fraction(joined.withColumn("task", F.spark_partition_id()), "task")
        < 0.25
    )


@pytest.mark.parametrize(
    "follow",
    [
        pytest.param(
            lambda tables: with_inning_id(tables, tables.deliveries), id="over"
        ),
        pytest.param(
            lambda tables: join_via_overs(
                tables, tables.deliveries, lambda overs: overs
            ),
            id="enriched over",
        ),
        pytest.param(lambda tables: with_match_id(tables, tables.overs), id="innings"),
        pytest.param(
            lambda tables: with_match_columns(tables, tables.innings, "year"),
            id="match",
        ),
    ],
)
def test_skewed_foreign_key_join_is_balanced_without_aqe(spark, lopsided, follow):
    tables = MatchTables.of(
        deliveries=lopsided.selectExpr("id", "key AS over_id"),
        overs=lopsided.selectExpr("id", "key AS inning_id", "value AS over_number"),
        innings=lopsided.selectExpr("id", "key AS matches_id", "value AS team_id"),
        matches=lopsided.selectExpr("id", "2019 AS year"),
    )
    with with_settings(
        spark, {ROWS_PER_KEY_CONF: "200", "spark.sql.adaptive.enabled": "false"}
    ):
        joined = follow(tables)
        assert_same_rows(
            joined.select("id"), lopsided.dropna(subset="key").select("id")
        )
        assert (
            max_group_fraction(
                joined.withColumn("task", F.spark_partition_id()), "task"
            )
            < 0.25
        )


def test_splittable_join_spreads_hot_key_across_tasks(spark, lopsided):
    totals = lopsided.groupBy("key").count()
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    }
    with with_settings(spark, low_skew_thresholds):
        joined = (
            splittable_join(lopsided, totals, ["key"])
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert_same_rows([row[:-1] for row in joined], lopsided.join(totals, "key"))
    assert len({row.task for row in joined if row.key == 0}) > 1


def test_connected_components_of_long_chains_and_stars_across_batches(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("stumpline.scale.components.BYTES_AT_ONCE", 1)
    monkeypatch.setattr("stumpline.scale.components.LINKS_PER_TASK", 100)
    nodes = Random(0).sample(range(100_000), 3000)
    chain = nodes[:1500]
    star = nodes[1500:2500]
    pairs = nodes[2500:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(pairs[::2], pairs[1::2]),
    ]
    rows = [("a", *edge) for edge in edges * 2] + [("b", chain[0], star[0])]
    components = [
        ("a", members) for members in (chain, star, *zip(pairs[::2], pairs[1::2]))
    ] + [("b", (chain[0], star[0]))]
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        roots = find_connected_components(
            spark.createDataFrame(rows, "graph string, x long, y long"),
            ["graph"],
            "x",
            "y",
        )
    assert_same_rows(
        roots,
        [
            (graph, node, min(members))
            for graph, members in components
            for node in sorted(members)[1:]
        ],
    )


def test_is_small_is_false_for_large_or_unknown_size_inputs(spark):
    assert is_small(spark.range(10))
    assert not is_small(spark.range(10).join(spark.range(10**9), "id", "left_semi"))
    assert not is_small(spark.createDataFrame([(1,)], "id long"))


def test_only_scans_with_too_few_partitions_are_repartitioned(spark):
    num_cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(1000, numPartitions=num_cores)
    assert ensure_parallelism(partitioned_df) is partitioned_df
    assert (
        ensure_parallelism(spark.range(1000, numPartitions=1)).rdd.getNumPartitions()
        == num_cores
    )


def make_fake_session(master, settings):
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_paths_are_unique_and_use_session_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(cluster_session, "job").startswith("hdfs:///shared/job-")
    assert new_scratch_path(cluster_session, "job") != new_scratch_path(
        cluster_session, "job"
    )


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session("yarn", {}))
