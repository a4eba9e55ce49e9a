"""Expose the full thirteen-table schema as SQL views, for ad hoc queries and SQL reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.model import MatchTables

# Empty by default; a full-schema load populates the first three. `{id}` is a placeholder for the id data type.
EMPTY_TABLES = {
    "meta": {"data_version": "string", "created": "date", "revision": "int"},
    "officials": {"id": "{id}", "name": "string"},
    "registry": {"id": "{id}", "person_id": "string", "player_id": "{id}"},
    "outcome": {
        "id": "{id}",
        "matches_id": "{id}",
        "winner_id": "{id}",
        "by_wickets": "int",
    },
}
# Columns that exported tables lack. They are filled with nulls when missing.
OPTIONAL_COLUMNS = {
    "matches": {"outcome_id": "{id}"},
    "deliveries": {"total_runs": "int"},
}


def register_tables(tables: MatchTables) -> dict[str, DataFrame]:
    """Create or replace a temporary view for each of the thirteen tables, and return the views by name."""
    spark = tables.matches.sparkSession
    id_type = dict(tables.matches.dtypes)["id"]

    def build_null_columns(
        columns: dict[str, str], existing_columns: list[str]
    ) -> list:
        missing = {
            name: data_type
            for name, data_type in columns.items()
            if name not in existing_columns
        }
        return [
            F.lit(None).cast(data_type.format(id=id_type)).alias(name)
            for name, data_type in missing.items()
        ]

    dfs = tables.as_dict()
    for table, columns in OPTIONAL_COLUMNS.items():
        dfs[table] = dfs[table].select(
            "*", *build_null_columns(columns, dfs[table].columns)
        )
    for table, columns in EMPTY_TABLES.items():
        dfs[table] = spark.range(0).select(build_null_columns(columns, []))
    dfs |= tables.details()
    for table, df in dfs.items():
        df.createOrReplaceTempView(table)
    return {table: spark.table(table) for table in dfs}
