"""Tests that streaming results match batch results regardless of batching, arrival order, restarts and replays."""

import zlib
from datetime import date, datetime
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from stumpline import MatchStore, TableFolder
from stumpline.operators.quality.inventory import match_summaries
from stumpline.queries import plain_sql
from stumpline.queries.inputs import stored_tables
from stumpline.scale import skew
from stumpline.session import with_settings
from stumpline.sources.datasets import UPDATES_SCHEMA
from stumpline.streaming import (
    intake,
    leaders,
    match_updates,
    plumbing,
    scoreboard,
    win_records,
)
from tests.support.by_hand import raw_data
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.documents import make_match_json, update
from tests.support.messy_tables import write_stored_tables, write_table

NUM_BATCHES = 3


@pytest.fixture
def feed(spark, tmp_path, monkeypatch, messy):
    """Provide a runner that streams tables to a job in randomly ordered batches and returns the output path.

    The job restarts for each batch. On the second batch it crashes just after publishing, before Spark commits
    the batch, which forces a replay.
    """
    original_publish = TableFolder.publish

    def publish_then_fail(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise RuntimeError("power cut")

    def run(start_query, **tables):
        output = str(tmp_path / "output")

        def process_available():
            start_query(
                *(
                    plumbing.read_file_stream(spark, source, tmp_path / source)
                    for source in tables
                ),
                output,
            ).awaitTermination()

        for batch_id in range(NUM_BATCHES):
            for source, name in tables.items():
                table = pq.read_table(f"{messy}/{name}.parquet")
                row_order = Random(source).sample(range(len(table)), len(table))
                (tmp_path / source).mkdir(exist_ok=True)
                pq.write_table(
                    table.take(row_order[batch_id::NUM_BATCHES]),
                    tmp_path / source / f"{batch_id}.parquet",
                )
            if batch_id == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="power cut"
                ):
                    patch.setattr(TableFolder, "publish", publish_then_fail)
                    process_available()
            process_available()
        return output

    return run


def test_loading_updates(spark, feed, messy, monkeypatch):
    monkeypatch.setattr(plumbing, "BATCHES_BETWEEN_COMPACTIONS", 2)
    store = MatchStore(
        spark, feed(match_updates.start_loading, updates="match_updates")
    )
    reference = raw_data(messy)
    assert_same_rows(
        match_summaries(store.tables()),
        reference.upsert_match_updates(from_files=False),
    )
    invalid = [
        (record.update["update_id"], record.reason)
        for record in reference.updates
        if record.reason
    ]
    assert_same_rows(store.quarantine().select("update_id", "reason"), invalid)


def test_win_records(spark, feed, messy):
    output = feed(win_records.start_win_records, updates="match_updates")
    assert_same_rows(
        win_records.read_win_records(spark, output),
        raw_data(messy).current_win_records(),
    )


@pytest.mark.parametrize("batches_between_compactions", [1, 32])
def test_intake_monitor(spark, feed, messy, monkeypatch, batches_between_compactions):
    monkeypatch.setattr(
        plumbing, "BATCHES_BETWEEN_COMPACTIONS", batches_between_compactions
    )
    output = feed(intake.start_intake_monitor, updates="match_updates")
    assert_same_rows(intake.read_intake(spark, output), raw_data(messy).intake())


def test_delays_ignore_dst_gap_in_session_time_zone(spark, tmp_path):
    timestamps = {
        "modified_at": datetime(2022, 3, 13, 2, 30),
        "received_at": datetime(2022, 3, 13, 4, 0),
    }
    (tmp_path / "inbox").mkdir()
    write_table(
        tmp_path / "inbox",
        "sent",
        UPDATES_SCHEMA,
        [update(1, "a", make_match_json(), **timestamps)],
    )
    output = str(tmp_path / "output")
    intake.start_intake_monitor(
        plumbing.read_file_stream(spark, "updates", tmp_path / "inbox"), output
    ).awaitTermination()
    assert collect_rows(intake.read_intake(spark, output)) == [
        (date(2022, 3, 13), "desk", 1, 0, 1, 5400)
    ]


def test_strike_rate_leaders(spark, feed, messy):
    tables = stored_tables(spark, messy)
    output = feed(
        lambda stream, path: leaders.start_leaderboard(stream, tables, path),
        deliveries="stored_deliveries",
    )
    assert_matches_sql(
        leaders.read_leaderboard(spark, output),
        plain_sql.load_statement("strike_rate_leaders_by_year"),
        messy,
    )


@pytest.mark.parametrize(
    ("rows_per_key", "passes", "samples"), [(100, 2, 0), (5, 3, 1)]
)
def test_leaderboard_scans_batch_twice_unless_over_id_is_skewed(
    spark, as_if_large, tmp_path, monkeypatch, rows_per_key, passes, samples
):
    rows_by_table = {
        "matches": [{"id": 1, "match_date": date(2019, 5, 1)}, {"id": 2}],
        "innings": [{"id": 1, "matches_id": 1}, {"id": 2, "matches_id": 2}],
        "overs": [
            {"id": over, "inning_id": inning}
            for over, inning in [(-1, 1), (2, 1), (2, 1), (3, 2), (4, None)]
        ],
        "players": [{"id": 1, "name": "Ash"}, {"id": 2**63 - 1}],
    }
    tables = stored_tables(spark, write_stored_tables(tmp_path, rows_by_table))
    # All deliveries share an id. Over 2 is duplicated, so its delivery counts twice.
    # The last six fail to join to a dated match or to a player.
    foreign_keys = [
        *[(-1, 1)] * 6,
        (2, 2**63 - 1),
        (3, 1),
        (4, 1),
        (None, 1),
        (999, 1),
        (-1, None),
        (-1, 999),
    ]
    deliveries = [
        {"id": 7, "over_id": over, "batter_id": batter, "runs_batter": 2}
        for over, batter in foreign_keys
    ]
    (tmp_path / "inbox").mkdir()
    sample_calls = []
    original_sample_of = skew._sample_of
    monkeypatch.setattr(
        skew,
        "_sample_of",
        lambda *args: sample_calls.append(args) or original_sample_of(*args),
    )

    def run_and_count_input_rows(name, rows):
        write_table(
            tmp_path / "inbox", name, plumbing.STREAM_SCHEMAS["deliveries"], rows
        )
        with with_settings(spark, {skew.ROWS_PER_KEY_CONF: str(rows_per_key)}):
            stream = plumbing.read_file_stream(spark, "deliveries", tmp_path / "inbox")
            query = leaders.start_leaderboard(stream, tables, f"{tmp_path}/leaders")
            query.awaitTermination()
        return query.lastProgress.numInputRows

    input_row_counts = run_and_count_input_rows(
        "odd", deliveries
    ), run_and_count_input_rows("empty", [])
    expected = [("Ash", 2019, 12, 6, 200.0, 1), (None, 2019, 4, 2, 200.0, 1)]
    assert_same_rows(leaders.read_leaderboard(spark, f"{tmp_path}/leaders"), expected)
    assert (
        input_row_counts == (passes * len(deliveries), 0)
        and len(sample_calls) == samples
    )


@pytest.mark.parametrize("block_bits", [6, scoreboard.BLOCK_BITS])
def test_scoreboard(spark, feed, messy, block_bits):
    def start_query(deliveries, wickets, output):
        return scoreboard.start_scoreboard(
            deliveries,
            wickets,
            stored_tables(spark, messy).overs,
            output,
            block_bits=block_bits,
        )

    output = feed(start_query, deliveries="stored_deliveries", wickets="stored_wickets")
    assert_matches_sql(
        scoreboard.read_scoreboard(spark, output),
        plain_sql.load_statement("scoreboard"),
        messy,
    )


def test_correction_retracts_previous_win(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "output")
    input_dir.mkdir()

    def apply_and_read(match_update):
        write_table(
            input_dir, str(match_update["update_id"]), UPDATES_SCHEMA, [match_update]
        )
        win_records.start_win_records(
            plumbing.read_file_stream(spark, "updates", input_dir), output
        ).awaitTermination()
        return collect_rows(
            win_records.read_win_records(spark, output).select(
                "name", "year", "games", "wins"
            )
        )

    corrected = make_match_json(outcome={"winner": "Brill"}, dates=["2020-01-01"])
    assert apply_and_read(update(1, "a", make_match_json(), minute=1)) == [
        ("Arden", 2019, 1, 1)
    ]
    assert apply_and_read(update(2, "a", corrected, minute=3)) == [
        ("Brill", 2020, 1, 1)
    ]
    assert apply_and_read(update(3, "a", make_match_json(), minute=2)) == [
        ("Brill", 2020, 1, 1)
    ]
    assert (
        apply_and_read(
            update(
                4,
                "a",
                make_match_json(outcome={"winner": "Brill", "method": "D/L"}),
                minute=3,
            )
        )
        == []
    )


def test_scoreboard_publishes_only_changed_innings(spark, tmp_path):
    overs = spark.createDataFrame([(1, 10), (2, 20)], "id long, inning_id long")
    output = str(tmp_path / "output")
    batches_by_source = {
        "deliveries": [
            [{"id": 1, "over_id": 1, "runs_batter": 4}],
            [{"id": 2, "over_id": 2, "runs_batter": 1}],
        ],
        "wickets": [[{"id": 1, "delivery_id": 2}], [{"id": 2, "delivery_id": 99}]],
    }
    for source, batches in batches_by_source.items():
        (tmp_path / source).mkdir()
    for batch_id in range(2):
        for source, batches in batches_by_source.items():
            write_table(
                tmp_path / source,
                str(batch_id),
                plumbing.STREAM_SCHEMAS[source],
                batches[batch_id],
            )
        streams = (
            plumbing.read_file_stream(spark, source, tmp_path / source)
            for source in batches_by_source
        )
        scoreboard.start_scoreboard(*streams, overs, output).awaitTermination()
    changes = plumbing.KeyedSink(spark, output, scoreboard.KEYS).changes()
    assert_same_rows(
        changes.select("batch_id", "inning_id", "wickets", "score_at_last_wicket"),
        [(0, 10, 0, None), (1, 20, 1, 1)],
    )


def test_scoreboard_emits_one_row_per_block_regardless_of_overs(
    spark, as_if_large, tmp_path, monkeypatch
):
    over_ids = [-(2**63), -1, 0, 63, 64, 10**12, 2**63 - 1]
    inning_ids = [10, 10, 20, 10, None, 20, 10]
    overs = spark.createDataFrame(
        [*zip(over_ids, inning_ids), (62, 30)], "id long, inning_id long"
    )
    rows_by_source = {
        "deliveries": [
            {"id": i, "over_id": over, "runs_batter": 2**i}
            for i, over in enumerate([*over_ids, 5])
        ],
        "wickets": [
            {"id": 1, "delivery_id": 0},
            {"id": 2, "delivery_id": 3},
            {"id": 3, "delivery_id": 7},
        ],
    }
    for source, rows in rows_by_source.items():
        (tmp_path / source).mkdir()
        write_table(tmp_path / source, "sent", plumbing.STREAM_SCHEMAS[source], rows)
    captured_dfs = []
    original_stash = scoreboard.stash
    monkeypatch.setattr(
        scoreboard,
        "stash",
        lambda df: captured_dfs.append(original_stash(df)) or captured_dfs[-1],
    )
    streams = (
        plumbing.read_file_stream(spark, source, tmp_path / source)
        for source in rows_by_source
    )
    scoreboard.start_scoreboard(
        *streams, overs, f"{tmp_path}/scores"
    ).awaitTermination()
    expected = [
        (10, 75, 4, 6, 2, 11),
        (20, 36, 2, 5, 0, None),
        (None, 16, 1, 4, 0, None),
    ]
    assert_same_rows(scoreboard.read_scoreboard(spark, f"{tmp_path}/scores"), expected)
    assert [df.count() for df in captured_dfs] == [1]


def test_scoreboard_reads_stored_partial_aggregates_once_per_batch(
    spark, as_if_large, tmp_path, monkeypatch
):
    overs = spark.createDataFrame(
        [(1, 10), (1, 10), (2, None)], "id long, inning_id long"
    )
    deliveries = [
        (0, 1, 1),
        (2, 1, 2),
        (3, 1, None),
        (4, 1, 4),
        (5, None, 6),
        (6, 2, 8),
    ]
    edge_cases = {
        "deliveries": [
            {"id": delivery, "over_id": over, "runs_batter": runs}
            for delivery, over, runs in deliveries
        ],
        "wickets": [
            {"id": 1, "delivery_id": delivery} for delivery in (2, 2, 5, 6, 99, None)
        ],
    }
    lookup_flags = []
    original_write = DataFrameWriter.parquet

    def spy_on_write(writer, *args, **kwargs):
        lookup_flags.append(
            any("/scores/pieces/" in file for file in writer._df.inputFiles())
        )
        original_write(writer, *args, **kwargs)

    def run_and_count_lookups(name, rows_by_source):
        lookup_flags.clear()
        for source, rows in rows_by_source.items():
            (tmp_path / source).mkdir(exist_ok=True)
            write_table(tmp_path / source, name, plumbing.STREAM_SCHEMAS[source], rows)
        streams = (
            plumbing.read_file_stream(spark, source, tmp_path / source)
            for source in rows_by_source
        )
        scoreboard.start_scoreboard(
            *streams, overs, f"{tmp_path}/scores", block_bits=1
        ).awaitTermination()
        return sum(lookup_flags)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_on_write)
    lookups = run_and_count_lookups("odd", edge_cases), run_and_count_lookups(
        "empty", dict.fromkeys(edge_cases, [])
    )
    expected = [(10, 7, 4, 4, 2, 3), (None, 8, 1, 6, 1, None)]
    assert_same_rows(scoreboard.read_scoreboard(spark, f"{tmp_path}/scores"), expected)
    assert lookups == (1, 0)


def test_scoreboard_reads_zlib_compressed_blocks():
    compressed = zlib.compress(
        np.array([[7, 3, 1, 4, 0], [1, 0, 0, -4, 1]], scoreboard.SLOT_DTYPE).tobytes(),
        level=3,
    )
    assert scoreboard._decompress_rows(
        compressed, len(scoreboard.SLOT_COLUMNS)
    ).tolist() == [[7, 3, 1, 4, 0], [8, 3, 1, 0, 1]]


def test_second_compaction_does_not_rewrite_compacted_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(plumbing, "BATCHES_BETWEEN_COMPACTIONS", 2)
    sink = plumbing.KeyedSink(spark, tmp_path, ["key"])
    path_history = []
    for batch_id in range(6):
        sink.add(
            spark.createDataFrame([(batch_id, 1), (None, 1)], "key long, amount long"),
            batch_id,
        )
        path_history.append(TableFolder(spark, tmp_path).paths(plumbing.CHANGES))
    assert [len(paths) for paths in path_history] == [
        1,
        2,
        1,
        2,
        3,
        2,
    ] and path_history[5][0] == path_history[2][0]
    assert_same_rows(
        sink.read(), [(None, 6), *((batch_id, 1) for batch_id in range(6))]
    )


def test_compaction_limits_write_amplification_on_long_streams():
    versions, num_rewritten = [], 0
    for version in range(1, 50_000):
        versions.append(version)
        if (cutoff_version := plumbing.find_compaction_start(versions)) is not None:
            versions = [*(v for v in versions if v <= cutoff_version), version]
            num_rewritten += version - cutoff_version
        assert (
            len(versions) <= 4 * plumbing.BATCHES_BETWEEN_COMPACTIONS
            and num_rewritten <= 3 * version
        )


def test_single_delivery_batch_avoids_full_overs_scan_and_totals_rewrite(
    spark, as_if_large, tmp_path
):
    data_dir = write_stored_tables(
        tmp_path,
        {
            "matches": [{"id": 1, "match_date": date(2019, 5, 1)}],
            "innings": [{"id": 1, "matches_id": 1}],
            "overs": [{"id": i, "inning_id": 1} for i in range(2000)],
            "players": [{"id": i, "name": f"P{i}"} for i in range(50)],
        },
    )
    overs_path = tmp_path / "stored_overs.parquet"
    tables = stored_tables(spark, data_dir)
    pq.write_table(pq.read_table(overs_path), overs_path, row_group_size=1000)
    for source in ("deliveries", "wickets"):
        (tmp_path / source).mkdir()

    def process_batch(name, deliveries):
        write_table(
            tmp_path / "deliveries",
            name,
            plumbing.STREAM_SCHEMAS["deliveries"],
            deliveries,
        )
        deliveries, wickets = (
            plumbing.read_file_stream(spark, source, tmp_path / source)
            for source in ("deliveries", "wickets")
        )
        leaders.start_leaderboard(
            deliveries, tables, f"{tmp_path}/leaders", top=1
        ).awaitTermination()
        scoreboard.start_scoreboard(
            deliveries, wickets, tables.overs, f"{tmp_path}/scores"
        ).awaitTermination()

    process_batch(
        "first",
        [{"id": i, "over_id": i, "batter_id": i, "runs_batter": 1} for i in range(50)],
    )
    # Corrupt the first row group of the overs file so that any job that fails to skip it raises an error.
    content = overs_path.read_bytes()
    overs_path.write_bytes(content[:4] + b"\xff" * 200 + content[204:])
    process_batch(
        "second", [{"id": 10**6, "over_id": 1999, "batter_id": 7, "runs_batter": 6}]
    )

    assert collect_rows(leaders.read_leaderboard(spark, f"{tmp_path}/leaders")) == [
        ("P7", 2019, 7, 2, 350.0, 1)
    ]
    assert collect_rows(
        scoreboard.read_scoreboard(spark, f"{tmp_path}/scores").select("runs", "balls")
    ) == [(56, 51)]
    assert (
        plumbing.KeyedSink(
            spark, f"{tmp_path}/leaders/totals", leaders.BATTER_YEAR_KEYS
        )
        .changes()
        .count()
        == 51
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        tables.overs.collect()
