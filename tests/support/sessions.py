"""Spark sessions and sample data for tests."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from stumpline import build_session
from stumpline.scale.skew import ROWS_PER_KEY_CONF

# These settings force even small inputs to be shuffled, partitioned and salted like a large table.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    ROWS_PER_KEY_CONF: "2",
}


def local_session() -> SparkSession:
    spark = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "2g",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Fail any job whose plan contains an implicit Cartesian product.
            "spark.sql.crossJoin.enabled": "false",
            # Results must not depend on the session time zone, so use one with an unusual UTC offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def sample_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
