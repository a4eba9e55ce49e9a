"""Monitor total, invalid and late counts of incoming documents by day and sender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stumpline.functions.times import (
    MICROSECONDS_PER_SECOND,
    microseconds_between,
    floor_to_seconds,
)
from stumpline.operators.documents.validation import validate_documents
from stumpline.streaming import plumbing

KEYS = ["day", "sender"]


def start_intake_monitor(
    updates: DataFrame,
    location: str,
    every: str | None = None,
    late_after_seconds: int = 3600,
) -> StreamingQuery:
    """Count deduplicated updates by modification date and sender. Validation runs first to avoid shuffling bodies."""
    validation_results = validate_documents(updates).selectExpr(
        "update_id",
        "cast(modified_at AS date) AS day",
        "coalesce(sender, 'unknown') AS sender",
        "reason",
        f"{microseconds_between('modified_at', 'received_at')} AS delay",
    )
    counts = (
        validation_results.dropDuplicates(["update_id"])
        .groupBy(KEYS)
        .agg(
            F.count("*").alias("updates"),
            F.count("reason").alias("invalid"),
            F.count_if(
                F.col("delay") > late_after_seconds * MICROSECONDS_PER_SECOND
            ).alias("late"),
            F.max(F.expr(floor_to_seconds("delay"))).alias("max_delay_seconds"),
        )
    )
    return plumbing.start(
        counts,
        location,
        plumbing.KeyedSink(updates.sparkSession, location, KEYS).write,
        every,
    )


def read_intake(spark: SparkSession, location: str) -> DataFrame:
    """Read the current counts for each day and sender."""
    return plumbing.KeyedSink(spark, location, KEYS).read()
