"""Tests that each query with a plain SQL equivalent returns the same results as that statement."""

import pytest

from stumpline.model import table_columns
from stumpline.queries import loads, plain_sql
from stumpline.queries.catalog import all_queries
from stumpline.queries.inputs import stored_tables
from tests.support.compare import assert_matches_sql, collect_rows, fetch_sql_rows

QUERIES = {
    name: query
    for name, query in all_queries().items()
    if plain_sql.has_statement(name)
}


@pytest.fixture(scope="module")
def store_and_export(spark, sample, tmp_path_factory):
    """Load the sample documents into a store, export its tables to Parquet for DuckDB, and return both paths."""
    store_dir, export_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("store", "export")
    )
    loads.load_match_folder(spark, sample, store_dir)
    for name, table in stored_tables(spark, store_dir).as_dict().items():
        table.select(table_columns(name)).write.parquet(
            f"{export_dir}/stored_{name}.parquet"
        )
    return store_dir, export_dir


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_plain_sql(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), plain_sql.load_statement(name), data_dir
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if "stored_" in plain_sql.load_statement(name)]
)
def test_query_on_store_matches_plain_sql(spark, store_and_export, name):
    store_dir, export_dir = store_and_export
    assert_matches_sql(
        QUERIES[name](spark, store_dir), plain_sql.load_statement(name), export_dir
    )


@pytest.mark.parametrize("name", ["team_win_records", "strike_rate_leaders"])
def test_report_row_order_matches_plain_sql(spark, data_dir, name):
    assert collect_rows(QUERIES[name](spark, data_dir)) == fetch_sql_rows(
        plain_sql.load_statement(name), data_dir
    )
