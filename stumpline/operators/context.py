"""Foreign key joins from deliveries to their over, innings and match.

Joining to a parent drops orphaned rows. The join is skipped when rows already have the requested columns, as those
from a `MatchStore` do. A faulty export can heavily skew rows towards one parent key, so joins are salted when the
parent table is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.functions.scoring import match_year
from stumpline.model import MatchTables, table_columns
from stumpline.scale.pruning import KeyProfile
from stumpline.scale.sizing import is_small, estimate_num_tasks
from stumpline.scale.skew import HotKeys, find_hot_keys, salted_join

# Maps each foreign key to the child table that contains it.
CHILD_TABLE_BY_KEY = {
    "over_id": "deliveries",
    "inning_id": "overs",
    "matches_id": "innings",
}


def select_matches_with_year(tables: MatchTables) -> DataFrame:
    """Return the matches keyed by `matches_id`, with a `year` column."""
    matches = tables.matches.withColumnRenamed("id", "matches_id")
    return matches if "year" in matches.columns else matches.select("*", match_year())


def select_innings(tables: MatchTables) -> DataFrame:
    return tables.innings.selectExpr("id AS inning_id", "matches_id", "team_id")


def select_overs(tables: MatchTables) -> DataFrame:
    return tables.overs.selectExpr("id AS over_id", "inning_id", "over_number")


def select_deliveries(tables: MatchTables) -> DataFrame:
    return tables.deliveries.select(table_columns("deliveries")).withColumnRenamed(
        "id", "delivery_id"
    )


def filter_by_year(df: DataFrame, year: int) -> DataFrame:
    """Filter rows to one calendar year. For a `MatchStore`, only that year's files are read."""
    return df.filter(F.col("year") == year)


def filter_tables_by_year(tables: MatchTables, year: int) -> MatchTables:
    """Filter the matches table to one year. A date range, unlike a computed year, allows predicate pushdown."""
    started_in_year = F.col("match_date").between(date(year, 1, 1), date(year, 12, 31))
    return tables.replace(matches=tables.matches.filter(started_in_year))


def join_parents(
    tables: MatchTables,
    df: DataFrame,
    parent_df: DataFrame,
    link: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows to their over, innings or match on the join key `link`, salting keys with too many rows for one task."""
    if is_small(parent_df):
        return df.join(parent_df, link, how)
    hot_keys = _find_hot_parent_keys(
        tables[CHILD_TABLE_BY_KEY[link]],
        link,
        tables.profiles.get((CHILD_TABLE_BY_KEY[link], link)),
    )
    return salted_join(df, parent_df, link, hot_keys, how)


def with_inning_id(tables: MatchTables, df: DataFrame) -> DataFrame:
    """Add `inning_id` to rows that have an `over_id`."""
    if "inning_id" in df.columns:
        return df
    return join_parents(tables, df, select_overs(tables).drop("over_number"), "over_id")


def with_match_id(tables: MatchTables, df: DataFrame) -> DataFrame:
    """Add `matches_id` to rows that have an `inning_id` or an `over_id`."""
    if "matches_id" in df.columns:
        return df
    return join_parents(
        tables,
        with_inning_id(tables, df),
        select_innings(tables).drop("team_id"),
        "inning_id",
    )


def with_match_columns(tables: MatchTables, df: DataFrame, *columns: str) -> DataFrame:
    """Add the given match `columns`. Deliveries are joined twice, so aggregate them first or use `join_via_overs`."""
    matches = select_matches_with_year(tables).select("matches_id", *columns)
    if "matches_id" in df.columns:
        return join_parents(tables, df, matches, "matches_id")
    innings = join_parents(
        tables, select_innings(tables).drop("team_id"), matches, "matches_id"
    )
    return join_parents(tables, with_inning_id(tables, df), innings, "inning_id")


def join_via_overs(
    tables: MatchTables, deliveries: DataFrame, enrich: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Join `deliveries` to their overs, including any columns added by `enrich`.

    If the overs are too large to broadcast, they are enriched first so that deliveries are shuffled only once.
    """
    overs = select_overs(tables)
    if is_small(overs):
        return enrich(deliveries.join(overs, "over_id"))
    return join_parents(tables, deliveries, enrich(overs), "over_id")


def join_deliveries_to_matches(tables: MatchTables, *columns: str) -> DataFrame:
    """Return the deliveries with the given match `columns`.

    The join sorts all deliveries, so its task count is based on their row count. Hot key detection reads one column.
    """
    if set(columns) <= set(tables.deliveries.columns):
        return tables.deliveries.withColumnRenamed("id", "delivery_id")
    deliveries = select_deliveries(tables)
    overs = select_overs(tables)
    if is_small(overs):
        return with_match_columns(tables, deliveries.join(overs, "over_id"), *columns)
    profile = tables.profiles.get(("deliveries", "over_id"))
    hot_keys = find_hot_keys(deliveries.select("over_id"), "over_id", profile=profile)
    num_tasks = estimate_num_tasks(deliveries, profile.rows if profile else None)
    return salted_join(
        deliveries,
        with_match_columns(tables, overs, *columns),
        "over_id",
        hot_keys,
        "inner",
        num_tasks,
    )


@lru_cache(maxsize=8)
def _find_hot_parent_keys(
    children: DataFrame, link: str, profile: KeyProfile | None
) -> HotKeys:
    return find_hot_keys(children, link, profile=profile)
