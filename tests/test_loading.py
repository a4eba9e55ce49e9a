"""Tests for loading, resuming, backfilling, merging and compacting a store."""

import json
from contextlib import contextmanager

import pytest

from stumpline import MatchStore, TableFolder
from stumpline.model import TABLE_NAMES
from stumpline.operators.quality import inventory, keys
from stumpline.plans import ledger, loading
from stumpline.plans.full_run import run_from_archives
from stumpline.plans.views import register_tables
from stumpline.queries import play, players
from stumpline.sources.datasets import FILES_SCHEMA, UPDATES_SCHEMA
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.documents import (
    copy_with_value,
    make_ball,
    match,
    make_match_json,
    update,
    zipped,
)

# Synthetic documents, including one that is deliberately truncated.
FILES = {
    "old": make_match_json(dates=["2018-05-01"]),
    "a": make_match_json(),
    "copy of a": make_match_json(),
    "cut": make_match_json()[:40],
}


def make_documents_df(spark, bodies):
    return spark.createDataFrame(bodies.items(), FILES_SCHEMA).coalesce(2)


def updates(spark, rows):
    return spark.createDataFrame(rows, UPDATES_SCHEMA).coalesce(2)


def loaded(spark, folder, bodies=FILES, **options):
    store = MatchStore(spark, folder)
    loading.load_documents(store, make_documents_df(spark, bodies), **options)
    return store


def content(store):
    dfs = {**store.tables().as_dict(), "quarantine": store.quarantine()}
    return {name: sorted(collect_rows(df), key=repr) for name, df in dfs.items()}


def get_doc_ids(store):
    return sorted(row.doc_id for row in store.tables().matches.collect())


@contextmanager
def stopping_at(failing_table):
    """Inject a write failure for `failing_table` and assert that the enclosed load raises it."""
    original_write = TableFolder._write

    def write_or_fail(self, table, df, *args, **kwargs):
        failing_df = df.filter("raise_error('executor lost') IS NULL")
        return original_write(
            self, table, failing_df if table == failing_table else df, *args, **kwargs
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="executor lost"
    ):
        patch.setattr(TableFolder, "_write", write_or_fail)
        yield


def test_load_produces_valid_keys_and_quarantines_invalid_documents(spark, tmp_path):
    store = loaded(spark, tmp_path)
    counts = (1, 1, 2, 4, 2, 4, 7, 2, 3)
    assert_same_rows(
        inventory.count_rows_per_match(store.tables()),
        [(name, *counts) for name in ("old", "a", "copy of a")],
    )
    assert collect_rows(store.quarantine().select("doc_id", "reason", "body")) == [
        ("cut", "malformed_json", FILES["cut"])
    ]
    assert keys.audit_primary_keys(store.tables()).filter("bad_ids > 0").isEmpty()
    audit_df = keys.audit_foreign_keys(store.tables())
    assert_same_rows(
        audit_df.filter("orphans + null_links > 0").select("column_name", "orphans"),
        [("bowl_out_id", 0), ("eliminator_id", 0)],
    )


def test_ids_sort_in_order_of_play(spark, tmp_path):
    overs = [
        {
            "over": 0,
            "deliveries": [
                make_ball("A1", "B1", "A2", 12 * over + ball) for ball in range(12)
            ],
        }
        for over in range(110)
    ]
    store = loaded(
        spark,
        tmp_path,
        {
            "long": json.dumps(
                copy_with_value(
                    match(), ("innings",), [{"team": "Arden", "overs": overs}]
                )
            )
        },
    )
    assert [
        row.runs_batter for row in store.tables().deliveries.orderBy("id").collect()
    ] == list(range(1320))


def test_full_refresh_replaces_all_earlier_loads(spark, tmp_path):
    initial_content = content(loaded(spark, tmp_path))
    store = loaded(spark, tmp_path, {"other": make_match_json(dates=["2021-01-01"])})
    assert get_doc_ids(store) == ["other"] and store.quarantine().isEmpty()
    loading.merge_updates(
        store, updates(spark, [update(1, "other", make_match_json())])
    )
    assert (
        content(loaded(spark, tmp_path, dict(reversed(FILES.items()))))
        == initial_content
    )


def test_matches_without_event_load_when_event_is_not_required(spark, tmp_path):
    assert get_doc_ids(
        loaded(
            spark,
            tmp_path,
            {"friendly": make_match_json(event=None)},
            require_event=False,
        )
    ) == ["friendly"]


def test_merges_and_backfills_inherit_options_from_last_full_refresh(spark, tmp_path):
    store = loaded(
        spark,
        tmp_path,
        {"a": make_match_json()},
        require_event=False,
        closing_only=True,
    )
    loading.merge_updates(
        store, updates(spark, [update(1, "b", make_match_json(event=None))])
    )
    store.compact()
    loading.replace_year(
        store,
        make_documents_df(
            spark, {"c": make_match_json(event=None, dates=["2020-01-01"])}
        ),
        2020,
    )
    delivery_counts_df = inventory.count_rows_per_match(store.tables()).select(
        "doc_id", "n_deliveries"
    )
    assert_same_rows(delivery_counts_df, [("a", 2), ("b", 2), ("c", 2)])


@pytest.mark.parametrize(
    "failing", [loading.STAGED_RECORDS, "deliveries", "quarantine"]
)
def test_failed_load_commits_nothing_and_resumes_without_rewriting_tables(
    spark, tmp_path, failing
):
    expected = content(loaded(spark, tmp_path / "unbroken"))
    folder = tmp_path / "store"
    loaded(spark, folder, {"before": make_match_json()})
    with stopping_at(failing):
        loaded(spark, folder, load_id="nightly")
    assert_same_rows(
        inventory.count_rows_per_match(MatchStore(spark, folder).tables()),
        [("before", 1, 1, 2, 4, 2, 4, 7, 2, 3)],
    )

    assert content(loaded(spark, folder, load_id="nightly")) == expected
    assert all(
        len(list(folder.glob(f"{table}/*/written_by=nightly-*/_SUCCESS"))) == 1
        for table in TABLE_NAMES
    )
    assert content(loaded(spark, folder, load_id="nightly")) == expected


@pytest.mark.parametrize(
    ("bodies", "options"),
    [
        ({"monday": make_match_json(), "tuesday": make_match_json()}, {}),
        ({"monday": make_match_json(city="Westport")}, {}),
        ({"monday": make_match_json()}, {"closing_only": True}),
    ],
)
def test_resumed_load_restarts_when_input_or_options_change(
    spark, tmp_path, bodies, options
):
    with stopping_at("deliveries"):
        loaded(
            spark, tmp_path / "store", {"monday": make_match_json()}, load_id="nightly"
        )
    resumed_store = loaded(
        spark, tmp_path / "store", bodies, load_id="nightly", **options
    )
    assert content(resumed_store) == content(
        loaded(spark, tmp_path / "unbroken", bodies, **options)
    )


def test_ledger_includes_hidden_and_empty_files(spark, tmp_path):
    valid_json = make_match_json().encode()
    files = {
        f"files/{name}": valid_json
        for name in ("a.json", "_b.json", ".c.json", "_late/d.json")
    } | {"files/empty": b""}
    files |= {"zips/_2019.zip": zipped([("a.json", valid_json)]), "zips/zero.zip": b""}
    files["zips/bare.zip"] = zipped([("folder/", "")])
    for name, data in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(data)
    store = MatchStore(spark, tmp_path / "store")
    assert ledger.load_with_ledger(
        store, str(tmp_path / "files"), str(tmp_path / "zips")
    ).counts() == (5, 2)
    assert_same_rows(
        ledger.ledger_with_deliveries(store),
        [
            *(
                ("files", name, "", "loaded", 7)
                for name in ("a.json", "_b.json", ".c.json", "_late/d.json")
            ),
            ("files", "empty", "", "malformed_json", 0),
            ("archives", "_2019.zip", "a.json", "loaded", 7),
            ("archives", "zero.zip", "", "unreadable_archive", 0),
            ("archives", "bare.zip", "", "empty_archive", 0),
        ],
    )


def test_full_schema_tables_are_updated_by_merges_and_cleared_by_default_load(
    spark, tmp_path
):
    def query_registry():
        register_tables(store.tables())
        return spark.sql(
            "SELECT person_id, name FROM registry JOIN players ON players.id = player_id"
        )

    store = loaded(spark, tmp_path, {"a": make_match_json()}, full_schema=True)
    assert_same_rows(query_registry(), [("p1", "A1"), ("p2", "B1")])
    corrected_json = make_match_json(
        registry={"people": {"A2": "p3", "B2": 7, "U One": "p4"}}, officials=None
    )
    loading.merge_updates(store, updates(spark, [update(1, "a", corrected_json)]))
    store.compact_recent()
    assert_same_rows(query_registry(), [("p3", "A2")])
    assert (spark.table("meta").count(), spark.table("officials").count()) == (1, 0)
    store = loaded(spark, tmp_path, {"a": make_match_json()})
    assert query_registry().isEmpty() and spark.table("meta").isEmpty()


def test_resumed_merge_does_not_overwrite_newer_versions(spark, tmp_path):
    store = loaded(spark, tmp_path, {"a": make_match_json()})
    older_df, newer_df = (
        updates(spark, [update(update_id, "a", make_match_json(), minute=update_id)])
        for update_id in (1, 2)
    )
    with stopping_at("deliveries"):
        loading.merge_updates(store, older_df, load_id="monday")
    loading.merge_updates(store, newer_df, load_id="tuesday")
    loading.merge_updates(store, older_df, load_id="monday")
    assert collect_rows(
        inventory.match_summaries(store.tables()).select("update_id", "n_deliveries")
    ) == [(2, 7)]


def test_completed_load_id_can_be_reused(spark, tmp_path):
    loaded(spark, tmp_path, {"monday": make_match_json()}, load_id="nightly")
    assert get_doc_ids(
        loaded(spark, tmp_path, {"tuesday": make_match_json()}, load_id="nightly")
    ) == ["tuesday"]


def test_replace_year_leaves_other_partitions_unchanged(spark, tmp_path):
    store = loaded(spark, tmp_path)
    files_2018 = set(tmp_path.glob("**/year=2018/*.parquet"))
    backfill_df = make_documents_df(
        spark,
        {
            "old": make_match_json(),
            "later": make_match_json(dates=["2020-01-01"]),
            "junk": "junk",
        },
    )
    loading.replace_year(store, backfill_df, 2019)
    backfilled_content = content(store)
    assert_same_rows(
        store.tables().matches.select("doc_id", "year"), [("old", 2018), ("old", 2019)]
    )
    assert keys.audit_primary_keys(store.tables()).filter("bad_ids > 0").isEmpty()
    assert set(tmp_path.glob("**/year=2018/*.parquet")) == files_2018

    loading.replace_year(store, backfill_df, 2019)
    assert content(store) == backfilled_content
    loading.replace_year(store, make_documents_df(spark, {}), 2019)
    assert {
        row.year for row in inventory.count_rows_per_year(store.tables()).collect()
    } == {2018}


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    abandoned_json = json.dumps(
        copy_with_value(
            match(dates=["2020-01-01"], outcome={}), ("innings",), [{"team": "Arden"}]
        )
    )
    update_rows = [
        update(5, "a", make_match_json(outcome={"winner": "Brill"}), minute=1),
        update(2, "a", make_match_json(), minute=2),
        update(3, "a", abandoned_json, minute=2),
        update(4, "a", None, minute=3),
        update(1, "new", make_match_json(outcome={"winner": "Brill"})),
    ]
    bulk_store = loaded(spark, tmp_path / "at once")
    incremental_store = loaded(spark, tmp_path / "piecemeal")
    loading.merge_updates(bulk_store, updates(spark, update_rows * 2))
    for batch in (update_rows[:1], update_rows[2:], update_rows):
        loading.merge_updates(incremental_store, updates(spark, batch))
    merged_content = content(bulk_store)
    assert content(incremental_store) == merged_content
    assert_same_rows(
        inventory.match_summaries(bulk_store.tables()).drop("match_date"),
        [
            ("a", 3, None, 1, 0, 0, 0),
            ("new", 1, "Brill", 2, 7, 2, 17),
            ("old", None, "Arden", 2, 7, 2, 17),
            ("copy of a", None, "Arden", 2, 7, 2, 17),
        ],
    )
    assert len(merged_content["deliveries"]) == 21
    assert_same_rows(
        bulk_store.quarantine().select("doc_id", "update_id"), [("cut", None), ("a", 4)]
    )

    incremental_store.compact()
    assert content(incremental_store) == merged_content
    assert (
        spark.read.parquet(*incremental_store.folder.paths("deliveries")).count() == 21
    )


def test_compact_recent_preserves_rows_and_does_not_rewrite_older_files(
    spark, tmp_path
):
    store = loaded(spark, tmp_path)
    initial_paths = store.folder.paths("deliveries")
    loading.merge_updates(
        store,
        updates(spark, [update(1, "a", make_match_json()), update(2, "b", "junk")]),
    )
    loading.replace_year(
        store,
        make_documents_df(spark, {"older": make_match_json(dates=["2018-01-01"])}),
        2018,
    )
    loading.merge_updates(
        store,
        updates(spark, [update(3, "a", make_match_json(outcome={"winner": "Brill"}))]),
    )
    expected = content(store)

    store.compact_recent()
    assert content(store) == expected
    compacted_paths = store.folder.paths("deliveries")
    assert len(compacted_paths) == 2 and compacted_paths[:1] == initial_paths
    for update_id in (4, 5):
        loading.merge_updates(
            store, updates(spark, [update(update_id, "a", make_match_json())])
        )
    store.compact_recent()
    assert store.folder.paths("deliveries")[:-1] == compacted_paths
    summaries_df = inventory.match_summaries(store.tables()).select(
        "doc_id", "update_id", "n_deliveries"
    )
    assert_same_rows(
        summaries_df, [("a", 5, 7), ("copy of a", None, 7), ("older", None, 7)]
    )


def test_end_to_end_run_from_zip_archives(spark, tmp_path):
    downloads = tmp_path / "downloads"
    downloads.mkdir()
    (downloads / "matches.zip").write_bytes(
        zipped([("a.json", make_match_json()), ("README.txt", "Scorebooks")])
    )
    (downloads / "broken.zip").write_bytes(b"PK")
    run = run_from_archives(spark, str(downloads), str(tmp_path / "store"))
    assert run.counts == (1, 2)
    assert collect_rows(run.reports["team_win_records"]) == [
        ("Arden", 2019, "male", 1, 1, 100.0)
    ]
    assert collect_rows(run.reports["best_teams"]) == [
        ("Arden", 2019, "male", 1, 1, 100.0, 1)
    ]
    assert collect_rows(run.reports["strike_rate_leaders"].drop("year")) == [
        ("A2", 6, 2, 300.0, 1),
        ("A1", 4, 2, 200.0, 2),
        ("B1", 4, 2, 200.0, 2),
        ("B2", 0, 1, 0.0, 4),
    ]
    assert_same_rows(
        MatchStore(spark, tmp_path / "store").quarantine().select("doc_id", "reason"),
        [
            ("broken.zip!/", "unreadable_archive"),
            ("matches.zip!/README.txt", "malformed_json"),
        ],
    )


def test_reports_read_closing_only_store(spark, tmp_path):
    store = loaded(spark, tmp_path, {"a": make_match_json()}, closing_only=True)
    assert collect_rows(inventory.count_rows_per_match(store.tables())) == [
        ("a", 1, 1, 2, 4, 2, 2, 2, 1, 2)
    ]
    leaders_df = players.strike_rate_leaders(spark, str(tmp_path))
    assert collect_rows(leaders_df) == [
        ("B1", 2019, 3, 1, 300.0, 1),
        ("B2", 2019, 0, 1, 0.0, 2),
    ]


def test_delivery_context_is_partitioned_by_year_and_overwritten_on_rerun(
    spark, sample, messy, tmp_path
):
    play.delivery_context(spark, sample, str(tmp_path))
    rerun_df = play.delivery_context(spark, messy, str(tmp_path))
    assert_same_rows(rerun_df, play.delivery_context(spark, messy))
    [path] = TableFolder(spark, tmp_path).paths("delivery_context")
    assert_same_rows(
        spark.read.parquet(f"{path}/year=2019"),
        rerun_df.filter("year = 2019").drop("year"),
    )
