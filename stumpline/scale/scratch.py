"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stumpline.sources.parquet import write_parquet


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stumpline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly write `frame` to a reliable checkpoint and return it with its lineage truncated."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(frame.sparkSession))
    return frame.checkpoint()


def stash(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Like `materialize`, but write Parquet to enable column pruning and accurate size statistics for join planning."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "stash")
    write_parquet(frame, path, *partition_by)
    return spark.read.schema(frame.schema).parquet(path)
