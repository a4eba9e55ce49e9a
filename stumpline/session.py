"""Spark session setup tuned for these jobs. Results do not depend on these settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static configuration that cannot be changed once Spark has started.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # A load generates more classes than the 100 Spark caches by default, so a stream would recompile them every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
}
# Jobs that write tables also apply these for the duration of the write.
WRITE_DEFAULTS = {
    # One open writer per year partition avoids sorting all rows in each task.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # A row can hold an entire match, so the default batch of 4096 rows can take hundreds of megabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # A match document is about 25 KB. At the default open cost of 4 MB a task would read only 32 of them.
    "spark.sql.files.openCostInBytes": "256k",
}
# Required for safe query plans on the match tables, so opening the tables applies any that are unset.
SAFETY_DEFAULTS = {
    # Consecutive ids compress to a byte or two per row on disk. Estimated from file size alone, a table with many
    # millions of rows would fall under the broadcast threshold.
    "spark.sql.sources.fileCompressionFactor": "16",
    # Split skewed join partitions even if that requires an extra shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
DEFAULTS = {
    **WRITE_DEFAULTS,
    **SAFETY_DEFAULTS,
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # Prefer a shuffled hash join to a sort-merge join when one side's partitions are small enough at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. spark-submit settings override `DEFAULTS`, and `settings` override both."""
    builder = SparkSession.builder.appName("stumpline").config(
        map={**STARTUP_CONFIG, **(settings or {})}
    )
    return apply_defaults(
        (builder.master(master) if master else builder).getOrCreate(), DEFAULTS
    )


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    """Apply the `defaults` that are not explicitly configured, and return the same session."""
    for key, value in get_unset_defaults(spark, defaults).items():
        spark.conf.set(key, value)
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the `defaults` that are not explicitly configured in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings to jobs run inside the block, and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
