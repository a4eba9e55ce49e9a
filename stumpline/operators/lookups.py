"""Foreign key lookups against the team and player tables.

All deliveries of unregistered players reference one placeholder row, and many foreign keys are null. To handle this
skew, the joins are salted whenever the lookup table is too large to broadcast.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from stumpline.model import REFERENCE_FOREIGN_KEYS, MatchTables, get_referencing_columns
from stumpline.operators.frames import filter_not_null, union_by_name
from stumpline.scale.sizing import is_small
from stumpline.scale.skew import HotKeys, find_hot_keys, salted_join

# A bucket (the `stretch` column) spans 2^8 consecutive delivery ids, roughly one match.
BALL_BUCKET_BITS = 8
FOREIGN_KEYS_BY_NAME = {f"{fk.table}.{fk.column}": fk for fk in REFERENCE_FOREIGN_KEYS}


def join_on_foreign_key(
    tables: MatchTables,
    df: DataFrame,
    foreign_key: str,
    lookup_df: DataFrame,
    how: str,
    key: str | None = None,
    hot_ids: HotKeys | None = None,
) -> DataFrame:
    """Join on `foreign_key`, given as 'table.column'. The join key on both sides is that column, or `key` if set.

    If `hot_ids` is omitted, hot keys are detected from the referencing table.
    """
    table, column, parent = FOREIGN_KEYS_BY_NAME[foreign_key]
    if is_small(lookup_df):
        return df.join(lookup_df, key or column, how)
    if hot_ids is None:
        hot_ids = _find_hot_ids(tables[table], *get_referencing_columns(parent)[table])
    return salted_join(df, lookup_df, key or column, hot_ids, how)


def with_name(
    tables: MatchTables,
    df: DataFrame,
    foreign_key: str,
    output_col: str = "name",
    how: str = "left",
    hot_ids: HotKeys | None = None,
) -> DataFrame:
    """Add the name of the team or player referenced by `foreign_key` as `output_col`."""
    _, column, parent = FOREIGN_KEYS_BY_NAME[foreign_key]
    names = tables[parent].selectExpr(f"id AS {column}", f"name AS {output_col}")
    return join_on_foreign_key(tables, df, foreign_key, names, how, hot_ids=hot_ids)


def with_player_name(
    tables: MatchTables, df: DataFrame, role: str, output_col: str = "name"
) -> DataFrame:
    """Replace the batter or bowler id with the player's name, dropping rows that do not resolve to a name."""
    named_df = with_name(tables, df, f"deliveries.{role}_id", output_col, "inner")
    return named_df.filter(f"{output_col} IS NOT NULL").drop(f"{role}_id")


def with_batter_and_bowler(tables: MatchTables, df: DataFrame) -> DataFrame:
    """Replace both ids with `batter` and `bowler` names, dropping rows where either does not resolve to a name."""
    return with_player_name(
        tables, with_player_name(tables, df, "batter", "batter"), "bowler", "bowler"
    )


def with_lookup_values(
    tables: MatchTables,
    df: DataFrame,
    table: str,
    lookup_df: DataFrame,
    links: Mapping[str, str],
) -> DataFrame:
    """Resolve several foreign keys in `df`, which holds rows of `table`, against one (id, value) lookup table.

    `links` maps each foreign key column to an output column, which is null if `lookup_df` has no match.
    """
    if table == "deliveries" and not is_small(lookup_df):
        return _lookup_by_bucket(tables, df, lookup_df, links)
    for fk_col, output_col in links.items():
        df = join_on_foreign_key(
            tables, df, f"{table}.{fk_col}", lookup_df.toDF(fk_col, output_col), "left"
        )
    return df


def with_ball_bucket(
    tables: MatchTables, df: DataFrame, id_col: str = "id"
) -> DataFrame:
    """Add a `stretch` column that buckets adjacent delivery ids in `id_col`. In a store, each document is a bucket."""
    if "matches_id" in tables.deliveries.columns:
        return df.withColumn("stretch", F.col("matches_id"))
    is_integral = isinstance(df.schema[id_col].dataType, IntegralType)
    return df.withColumn(
        "stretch",
        F.shiftright(id_col, BALL_BUCKET_BITS) if is_integral else F.col(id_col),
    )


def with_bucket_maps(balls: DataFrame, **lookups: DataFrame) -> DataFrame:
    """Add one map column to `balls` for each of the `lookups`, whose columns are (bucket, key, value).

    The balls are shuffled once regardless of the number of lookups, and adjacent balls stay together, so they
    compress well. Map size is bounded by the bucket size, or in a store by one document.
    """
    entries = union_by_name(
        lookup_df.toDF("stretch", "key", "value").select(
            "stretch", F.struct("key", "value").alias(name)
        )
        for name, lookup_df in lookups.items()
    )
    maps = (F.map_from_entries(F.collect_list(name)).alias(name) for name in lookups)
    # Repartition first: a bucket's entries come from many tasks, so partial aggregation would only enlarge the shuffle.
    return balls.join(
        entries.repartition("stretch").groupBy("stretch").agg(*maps), "stretch", "left"
    )


def lookup_players_by_bucket(
    tables: MatchTables,
    lookup_df: DataFrame,
    links: Iterable[str],
    how: str = "inner",
    hot_ids: HotKeys | None = None,
) -> DataFrame:
    """Return the distinct player ids in each bucket's `links` columns, with their values from `lookup_df`."""
    ids_df = with_ball_bucket(tables, tables.deliveries).select(
        "stretch", F.explode(F.array(*links)).alias("player")
    )
    ids_df = filter_not_null(ids_df, "player").distinct()
    values_df = lookup_df.toDF("player", "value")
    joined = join_on_foreign_key(
        tables,
        ids_df,
        "deliveries.batter_id",
        values_df,
        how,
        key="player",
        hot_ids=hot_ids,
    )
    return joined.select("stretch", "player", "value")


def find_hot_players(tables: MatchTables, *table_names: str) -> HotKeys:
    """Return player ids that are hot keys in any of the named tables, each with its maximum task count across them."""
    hot_ids = Counter()
    if not is_small(tables.players):
        for table in table_names:
            hot_ids |= Counter(
                _find_hot_ids(tables[table], *get_referencing_columns("players")[table])
            )
    return hot_ids


@lru_cache(maxsize=8)
def _find_hot_ids(table: DataFrame, *links: str) -> HotKeys:
    """Find hot keys across the `links` columns, e.g. a ball's three player ids. All their joins share one sample."""
    return find_hot_keys(
        table,
        "link",
        lambda sample: sample.select(F.explode(F.array(*links)).alias("link")),
    )


def _lookup_by_bucket(
    tables: MatchTables,
    balls: DataFrame,
    lookup_df: DataFrame,
    links: Mapping[str, str],
) -> DataFrame:
    """Look up players once per bucket rather than per foreign key, since adjacent balls share a few players."""
    return (
        with_bucket_maps(
            with_ball_bucket(tables, balls),
            found=lookup_players_by_bucket(tables, lookup_df, links),
        )
        .withColumns(
            {
                output_col: F.try_element_at("found", F.col(fk_col))
                for fk_col, output_col in links.items()
            }
        )
        .drop("stretch", "found")
    )
