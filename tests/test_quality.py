"""Tests for primary and foreign key audits, and for the tables written by repairs."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from stumpline import TableFolder
from stumpline.model import (
    FOREIGN_KEYS,
    REFERENCE_FOREIGN_KEYS,
    PARENT_FOREIGN_KEYS,
    TABLE_NAMES,
)
from stumpline.operators.quality import keys
from stumpline.operators.repairs.duplicate_matches import find_duplicate_matches
from stumpline.operators.repairs.stray_links import find_cross_match_players
from stumpline.queries import quality
from stumpline.queries.inputs import stored_tables
from tests.support.compare import assert_same_rows, collect_rows, fetch_sql_rows


@pytest.fixture
def stored(data_dir):
    """Load each stored table as a dictionary of rows keyed by id."""
    tables = {
        name: pq.read_table(f"{data_dir}/stored_{name}.parquet").to_pylist()
        for name in TABLE_NAMES
    }
    return {name: {row["id"]: row for row in rows} for name, rows in tables.items()}


def assert_written(spark, folder, expected, table_names):
    for name in table_names:
        assert_same_rows(
            TableFolder(spark, folder).read(name),
            [row.values() for row in expected[name].values()],
        )


def remap_foreign_keys(tables, parent, id_mapping):
    for foreign_key in REFERENCE_FOREIGN_KEYS:
        if foreign_key.parent == parent:
            for row in tables[foreign_key.table].values():
                row[foreign_key.column] = id_mapping.get(
                    row[foreign_key.column], row[foreign_key.column]
                )


def test_foreign_keys(spark, data_dir, stored):
    expected = []
    for table, column, parent in FOREIGN_KEYS:
        values = [row[column] for row in stored[table].values()]
        orphans = [
            value
            for value in values
            if value is not None and value not in stored[parent]
        ]
        expected.append(
            (table, column, parent, values.count(None), len(orphans), len(set(orphans)))
        )
    assert len(expected) == 19
    assert_same_rows(quality.check_foreign_keys(spark, data_dir), expected)


def test_primary_key_audit_detects_null_and_duplicate_ids(spark, empty):
    innings_df = spark.createDataFrame(
        [(1,), (1,), (1,), (2,), (None,), (None,)], "id long"
    )
    audit_df = keys.audit_primary_keys(
        stored_tables(spark, empty).replace(innings=innings_df)
    )
    assert collect_rows(audit_df.filter("row_count > 0")) == [("innings", 6, 4, 2, 3)]


def test_dedupe_players_remaps_all_foreign_keys(spark, data_dir, stored, tmp_path):
    quality.dedupe_players(spark, data_dir, str(tmp_path))
    first_ids, id_mapping = {}, {}
    for player_id, row in sorted(stored["players"].items()):
        id_mapping[player_id] = (
            player_id
            if row["name"] is None
            else first_ids.setdefault((row["team_id"], row["name"]), player_id)
        )
    remap_foreign_keys(stored, "players", id_mapping)
    stored["players"] = {
        player_id: stored["players"][player_id] for player_id in id_mapping.values()
    }
    assert_written(
        spark, tmp_path, stored, ["players", "deliveries", "wickets", "matches"]
    )


def test_relinking_writes_all_deliveries(spark, data_dir, stored, tmp_path):
    quality.relink_to_own_match(spark, data_dir, str(tmp_path))
    fixes_sql = "SELECT delivery_id, role, new_player_id FROM {relink_to_own_match} WHERE new_player_id IS NOT NULL"
    for delivery_id, role, player_id in fetch_sql_rows(fixes_sql, data_dir):
        stored["deliveries"][delivery_id][f"{role}_id"] = player_id
    assert_written(spark, tmp_path, stored, ["deliveries"])


def test_drop_duplicate_matches_cascades_deletes_and_remaps_foreign_keys(
    spark, data_dir, stored, tmp_path
):
    quality.drop_duplicate_matches(spark, data_dir, str(tmp_path))
    canonical_match_ids = {
        "matches": dict(
            fetch_sql_rows(
                "SELECT matches_id, kept_id FROM {drop_duplicate_matches}", data_dir
            )
        )
    }
    for table, column, parent in PARENT_FOREIGN_KEYS:
        deleted_parents = canonical_match_ids[parent]
        canonical_match_ids[table] = {
            row["id"]: deleted_parents[row[column]]
            for row in stored[table].values()
            if row[column] in deleted_parents
        }
    remaining = {
        name: {
            key: row
            for key, row in rows.items()
            if key not in canonical_match_ids[name]
        }
        for name, rows in stored.items()
    }

    for parent in ("teams", "players"):
        candidates_by_name = defaultdict(list)
        for row in remaining[parent].values():
            team = (
                row if parent == "teams" else remaining["teams"].get(row["team_id"], {})
            )
            candidates_by_name[row["name"]].append((team.get("matches_id"), row["id"]))
        id_mapping = {
            old_id: min(
                (match_id != canonical_match_id, new_id)
                for match_id, new_id in candidates_by_name[name]
            )[1]
            for old_id, canonical_match_id in canonical_match_ids[parent].items()
            if (name := stored[parent][old_id]["name"]) is not None
            and candidates_by_name[name]
        }
        remap_foreign_keys(remaining, parent, id_mapping)
    assert_written(spark, tmp_path, remaining, TABLE_NAMES)


def test_combined_repairs_resolve_fixable_issues_without_losing_deliveries(
    spark, sample, tmp_path
):
    output_dir = str(tmp_path)
    removed = {
        name: before - after
        for name, before, after in collect_rows(
            quality.repair_stored_tables(spark, sample, output_dir)
        )
    }
    duplicates_sql = "SELECT count(*), sum(n_teams), sum(n_deliveries), sum(n_wickets) FROM {drop_duplicate_matches}"
    assert [
        (
            removed["matches"],
            removed["teams"],
            removed["deliveries"],
            removed["wickets"],
        )
    ] == fetch_sql_rows(duplicates_sql, sample)
    assert removed["matches"] > 0

    tables = stored_tables(spark, output_dir)
    assert find_duplicate_matches(tables).isEmpty()
    assert (
        find_cross_match_players(tables).filter("new_player_id IS NOT NULL").isEmpty()
    )
    assert (
        tables.players.filter("name IS NOT NULL")
        .groupBy("team_id", "name")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
