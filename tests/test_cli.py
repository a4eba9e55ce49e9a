"""End-to-end tests for the command-line interface."""

import shutil

import pyarrow.parquet as pq
import pytest

from stumpline import TableFolder, cli
from stumpline.queries import plain_sql
from stumpline.queries.catalog import all_queries
from stumpline.sources.datasets import UPDATES_SCHEMA
from tests.support.compare import assert_matches_sql
from tests.support.documents import make_match_json, update, zipped
from tests.support.messy_tables import write_table
from tests.support.sessions import sample_dir


@pytest.fixture
def stumpline(spark, capsys, monkeypatch):
    """Provide a CLI runner that uses the test Spark session, checks the exit status and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run(*arguments, status=0):
        assert cli.main([str(argument) for argument in arguments]) == status
        return capsys.readouterr().out

    return run


def test_store_lifecycle_from_download_to_compaction(stumpline, tmp_path):
    store = tmp_path / "store"
    inbox = tmp_path / "inbox"
    # Synthetic archive, including one member that is not a match document.
    (tmp_path / "all.zip").write_bytes(
        zipped([("a.json", make_match_json()), ("notes.txt", "Rain stopped play.")])
    )
    stdout = stumpline("run", tmp_path / "all.zip", store)
    assert (
        "1 documents loaded, 1 failed" in stdout
        and "best_teams: The team of each gender" in stdout
    )

    inbox.mkdir()
    (inbox / "old.json").write_text(make_match_json(dates=["2018-05-01"]))
    write_table(
        tmp_path,
        "updates",
        UPDATES_SCHEMA,
        [update(1, "new.json", make_match_json(dates=["2020-05-01"]))],
    )
    assert stumpline("backfill", 2018, inbox, store) == "1 documents loaded, 0 failed\n"
    assert (
        stumpline("merge", tmp_path / "updates.parquet", store)
        == "1 documents loaded, 0 failed\n"
    )
    assert "deliveries/written_in=1" in stumpline("compact", store)

    stumpline("sql", "SELECT year FROM matches", store, "--save", tmp_path / "years")
    assert sorted(pq.read_table(tmp_path / "years")["year"].to_pylist()) == [
        2018,
        2019,
        2020,
    ]
    assert "|Arden|2018|" in stumpline("query", "best_teams", store, "--year", 2018)
    assert "malformed_json" in stumpline("show", "quarantine", store)
    assert stumpline("rejects", store, tmp_path / "returned") == "1 files written\n"
    assert [
        file.read_text() for file in (tmp_path / "returned").glob("malformed_json-*")
    ] == ["Rain stopped play."]


def test_run_saves_full_custom_reports_and_continues_after_failure(
    spark, stumpline, tmp_path
):
    (tmp_path / "all.zip").write_bytes(
        zipped((f"{index}.json", make_match_json()) for index in range(10))
    )
    (tmp_path / "typo.sql").write_text("SELEC 1")
    (tmp_path / "balls.sql").write_text(
        "-- Each ball; it's long.\nSELECT id, ';' FROM deliveries; DROP VIEW overs"
    )
    files = tmp_path / "typo.sql", tmp_path / "balls.sql"
    stdout = stumpline(
        "run", tmp_path / "all.zip", tmp_path / "store", "--files", *files, status=1
    )
    assert (
        "typo failed: ParseException" in stdout
        and "balls: Each ball; it's long.\n70 rows saved" in stdout
    )
    reports = TableFolder(spark, tmp_path / "store" / "reports")
    assert (
        reports.read("balls").count() == 70
        and "typo" not in reports
        and spark.table("overs").count() == 40
    )


def test_load_folders_records_failures_in_ledger(stumpline, tmp_path):
    for folder, content in {"loose": make_match_json().encode(), "zips": b""}.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "_first").write_bytes(content)
    stdout = stumpline(
        "load-folders", tmp_path / "loose", tmp_path / "zips", tmp_path / "store"
    )
    assert stdout == "1 documents loaded, 1 failed\n"
    assert "unreadable_archive" in stumpline("show", "ledger", tmp_path / "store")


def test_friendlies_load_only_with_flag(stumpline, tmp_path):
    (tmp_path / "friendly.json").write_text(make_match_json(event=None))
    command = "load", tmp_path / "friendly.json", tmp_path / "store"
    assert stumpline(*command) == "0 documents loaded, 1 failed\n"
    assert stumpline(*command, "--friendlies") == "1 documents loaded, 0 failed\n"


def test_failed_report_sets_exit_status(stumpline, sample, tmp_path):
    (tmp_path / "sound.sql").write_text("SELECT :year AS season")
    (tmp_path / "typo.sql").write_text("SELEC 1")
    files = tmp_path / "typo.sql", tmp_path / "sound.sql"
    stumpline(
        "reports", sample, tmp_path / "out", "--year", 2021, "--files", *files, status=1
    )
    assert "2021" in stumpline("show", "sound", tmp_path / "out")


def test_delivery_streams_process_available_files(spark, stumpline, tmp_path):
    data_dir = sample_dir("sf0.001")
    deliveries_dir = tmp_path / "deliveries"
    wickets_dir = tmp_path / "wickets"
    for folder in (deliveries_dir, wickets_dir):
        folder.mkdir()
        shutil.copy(f"{data_dir}/stored_{folder.name}.parquet", folder)
    stumpline("stream-leaders", deliveries_dir, data_dir, tmp_path / "leaders")
    stumpline(
        "stream-scoreboard",
        deliveries_dir,
        wickets_dir,
        data_dir,
        tmp_path / "scoreboard",
    )
    for result_name, statement_name in {
        "leaders": "strike_rate_leaders_by_year",
        "scoreboard": "scoreboard",
    }.items():
        output_path = str(tmp_path / f"saved {result_name}")
        stumpline("current", result_name, tmp_path / result_name, "--save", output_path)
        assert_matches_sql(
            spark.read.parquet(output_path),
            plain_sql.load_statement(statement_name),
            data_dir,
        )


def test_update_backlog_is_processed_one_file_per_batch(stumpline, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name in ("original", "copy"):
        write_table(
            tmp_path / "inbox",
            name,
            UPDATES_SCHEMA,
            [update(1, "a", make_match_json())],
        )
    stumpline(
        "stream",
        "intake",
        tmp_path / "inbox",
        tmp_path / "intake",
        "--files-per-batch",
        1,
    )
    assert (tmp_path / "intake" / "_progress" / "commits" / "1").exists()
    assert "|2022-01-01|desk  |1 " in stumpline(
        "current", "intake", tmp_path / "intake"
    )


def test_model_trained_on_one_dataset_scores_another(stumpline, sample, tmp_path):
    stumpline("query", "match_winner_forecast", sample, "--output", tmp_path / "model")
    stumpline(
        "score",
        "match-winner",
        tmp_path / "model",
        sample_dir("sf0.001"),
        "--save",
        tmp_path / "odds",
    )
    probabilities = pq.read_table(tmp_path / "odds")["a_win_probability"].to_pylist()
    assert len(set(probabilities)) > 1 and all(
        0 < probability < 1 for probability in probabilities
    )


def test_every_query_is_listed_and_described(stumpline):
    assert [line.split()[0] for line in stumpline("queries").splitlines()] == list(
        all_queries()
    )
    assert all(stumpline("describe", name).strip() for name in all_queries())


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["nonsense", "data"], "no query"),
        (["team_pools", "data", "--year", 2019], "--year"),
    ],
)
def test_invalid_arguments_exit_with_error_message(stumpline, arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        stumpline("query", *arguments)
