"""Test that multi-step jobs return the same rows when executors are lost after each checkpoint or Parquet write."""

import pytest
from pyspark.sql import DataFrameWriter

from stumpline.queries import players, teams
from tests.support.compare import assert_same_rows, collect_rows


def simulate_executor_loss(spark):
    """Discard all shuffle outputs and cached blocks, as Spark does when their executors are lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "query",
    [players.batter_rolling_form, players.fastest_fifties, teams.team_elo_ratings],
)
def test_job_recovers_from_executor_loss(spark, messy_as_if_large, monkeypatch, query):
    expected = collect_rows(query(spark, messy_as_if_large))
    losses = []

    def with_executor_loss(method):
        def wrapper(*args, **kwargs):
            result = method(*args, **kwargs)
            losses.append(simulate_executor_loss(spark))
            return result

        return wrapper

    for cls, method_name in (
        (type(spark.range(0)), "checkpoint"),
        (DataFrameWriter, "parquet"),
    ):
        monkeypatch.setattr(
            cls, method_name, with_executor_loss(getattr(cls, method_name))
        )
    assert_same_rows(query(spark, messy_as_if_large), expected)
    assert losses
