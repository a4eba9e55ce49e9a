"""Read raw input and exported tables from a data directory, each a Parquet file or folder named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stumpline.model import TABLE_SCHEMAS, MatchTables
from stumpline.scale.sizing import ensure_parallelism
from stumpline.session import SAFETY_DEFAULTS, apply_defaults

FILES_SCHEMA = "doc_id string, body string"
ARCHIVES_SCHEMA = "archive_name string, content binary"
UPDATES_SCHEMA = (
    "update_id bigint, doc_id string, sender string, modified_at timestamp_ntz, received_at timestamp_ntz, "
    "body string"
)


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def is_table_path(location: str) -> bool:
    return str(location).rstrip("/").endswith(".parquet")


def read_stored_tables(spark: SparkSession, data_dir: str) -> MatchTables:
    """Read the nine `stored_*` tables exported from a relational database."""
    apply_defaults(spark, SAFETY_DEFAULTS)
    return MatchTables(
        lambda name: spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            table_path(data_dir, f"stored_{name}")
        )
    )


def read_updates(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet table of new and corrected documents. Rows with the same `update_id` are duplicates."""
    return ensure_parallelism(spark.read.schema(UPDATES_SCHEMA).parquet(location))
