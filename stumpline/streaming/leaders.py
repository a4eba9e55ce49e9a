"""Maintain each year's strike-rate leaderboard from a stream of balls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stumpline.model import MatchTables
from stumpline.operators.players.strike_rates import batter_totals, top_batters_by_year
from stumpline.scale.pruning import prune_by_key_ranges, profile_keys
from stumpline.scale.sizing import is_small
from stumpline.sources.table_folder import TableFolder
from stumpline.streaming import plumbing

LEADERS = "leaders"
BATTER_YEAR_KEYS = ["name", "year"]
# Join path from a ball to its batter and match, as {child table: {foreign key: parent table}}.
FOREIGN_KEYS = {
    "deliveries": {"over_id": "overs", "batter_id": "players"},
    "overs": {"inning_id": "innings"},
    "innings": {"matches_id": "matches"},
}


def start_leaderboard(
    balls: DataFrame,
    tables: MatchTables,
    location: str,
    every: str | None = None,
    top: int = 20,
) -> StreamingQuery:
    """Add each micro-batch of `balls` to the stored batter totals, treating the other `tables` as static.

    A batch reads only the id ranges it references, and writes only the totals it changes. A strike rate can fall as
    well as rise, so a batter may leave and re-enter the leaderboard; every affected year is therefore fully re-ranked.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        output = TableFolder(batch_df.sparkSession, location)
        if plumbing.is_replay(output, batch_id):
            return
        totals = plumbing.KeyedSink(
            batch_df.sparkSession, f"{location}/totals", BATTER_YEAR_KEYS
        )
        totals.add(
            batter_totals(_prune_to_referenced_ranges(batch_df, tables)), batch_id
        )
        affected_years = [
            year
            for (year,) in totals.changed_by(batch_id)
            .select("year")
            .distinct()
            .collect()
        ]
        leaders = top_batters_by_year(
            totals.read().filter(F.col("year").isin(affected_years)), top
        )
        if LEADERS in output:
            leaders = leaders.unionByName(
                output.read(LEADERS).filter(~F.col("year").isin(affected_years))
            )
        output.publish({LEADERS: leaders}, notes={plumbing.LAST_BATCH: batch_id})

    return plumbing.start(balls, location, process_batch, every)


def read_leaderboard(spark: SparkSession, location: str) -> DataFrame:
    return TableFolder(spark, location).read(LEADERS)


def _prune_to_referenced_ranges(balls: DataFrame, tables: MatchTables) -> MatchTables:
    """Prune large tables to the id ranges referenced by `balls`. The same pass collects row counts for the joins."""
    pruned_tables = {"deliveries": balls}
    profiles = {}
    for child, parent_by_key in FOREIGN_KEYS.items():
        pruned_tables |= {parent: tables[parent] for parent in parent_by_key.values()}
        large_table_keys = [
            key for key, parent in parent_by_key.items() if not is_small(tables[parent])
        ]
        for key, profile in profile_keys(
            pruned_tables[child], *large_table_keys
        ).items():
            pruned_tables[parent_by_key[key]] = prune_by_key_ranges(
                tables[parent_by_key[key]], "id", profile
            )
            profiles[child, key] = profile
    return MatchTables.of(**pruned_tables).with_profiles(profiles)
