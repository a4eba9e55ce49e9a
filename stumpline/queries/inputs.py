"""Input readers and output locations for the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stumpline.model import MatchTables
from stumpline.scale.scratch import new_scratch_path
from stumpline.sources.archives import read_archives
from stumpline.sources.datasets import read_stored_tables, read_updates, table_path
from stumpline.sources.documents import read_documents
from stumpline.sources.match_store import MatchStore
from stumpline.sources.table_folder import TableFolder


def stored_tables(spark: SparkSession, data_dir: str) -> MatchTables:
    """Read the `MatchStore` at `data_dir` if it exists, falling back to the directory's `stored_*` tables."""
    store = MatchStore(spark, data_dir)
    return store.tables() if store.exists else read_stored_tables(spark, data_dir)


def match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, table_path(data_dir, "match_files"))


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archives(spark, table_path(data_dir, "match_archives"))


def match_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_updates(spark, table_path(data_dir, "match_updates"))


def get_output_folder(
    spark: SparkSession, output: str | None, label: str
) -> TableFolder:
    return TableFolder(spark, output or new_scratch_path(spark, label))


def get_output_store(spark: SparkSession, output: str | None) -> MatchStore:
    return MatchStore(spark, output or new_scratch_path(spark, "store"))
