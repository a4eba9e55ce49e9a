"""Tests for standard report rules on handcrafted match results, SQL views and the SQL report runner."""

import pyarrow.parquet as pq
import pytest

from stumpline import TableFolder
from stumpline.model import TABLE_NAMES
from stumpline.operators.documents.flatten import to_tables
from stumpline.operators.documents.records import parse_valid_records
from stumpline.operators.players.strike_rates import batter_totals, top_batters
from stumpline.operators.teams.win_records import (
    best_teams,
    keep_if_any_decided,
    sort_records,
    win_records,
)
from stumpline.plans import reporting
from stumpline.queries import loads, plain_sql
from stumpline.queries.inputs import stored_tables
from stumpline.scale.scratch import stash
from stumpline.sources.datasets import FILES_SCHEMA
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.documents import make_match_json


@pytest.fixture(scope="module")
def season(spark):
    def make_womens_match(teams, **outcome):
        return make_match_json(gender="female", teams=teams, outcome=outcome)

    documents = [
        *[make_match_json()] * 7,
        make_match_json(outcome={"winner": "Brill"}),
        make_match_json(outcome={"winner": "Brill", "method": "D/L"}),
        make_womens_match(["Arden", "Corve"], winner="Arden"),
        *[make_womens_match(["Brill", "Corve"], winner="Brill")] * 2,
        make_womens_match(["Brill", "Corve"], result="tie", eliminator="Brill"),
        make_womens_match(["Brill", "Corve"], result="no result"),
        make_match_json(
            dates=["2018-06-01"],
            teams=["Arden", "Corve"],
            outcome={"winner": "Corve", "method": "Awarded"},
        ),
        make_match_json(dates=["2018-12-31", "2019-01-01"], teams=["Arden", "Corve"]),
    ]
    files_df = spark.createDataFrame(
        [(str(i), document) for i, document in enumerate(documents)], FILES_SCHEMA
    )
    return to_tables(stash(parse_valid_records(files_df)))


def test_win_records_round_half_to_even_count_ties_and_exclude_dl_matches(season):
    assert collect_rows(sort_records(win_records(season))) == [
        ("Arden", 2018, "male", 2, 1, 50.0),
        ("Arden", 2019, "male", 8, 7, 88.0),
        ("Arden", 2019, "female", 1, 1, 100.0),
        ("Brill", 2019, "male", 8, 1, 12.0),
        ("Brill", 2019, "female", 4, 2, 50.0),
        ("Corve", 2018, "male", 2, 1, 50.0),
    ]


def test_decided_records_keep_winless_teams(season):
    records = win_records(season, decided_only=True, include_winless=True).filter(
        "gender = 'female'"
    )
    assert_same_rows(
        records.select("name", "games", "wins"),
        [("Arden", 1, 1), ("Brill", 2, 2), ("Corve", 3, 0)],
    )


@pytest.mark.parametrize(
    ("methods", "games"), [((), 32), (("D/L",), 30), (("D/L", "Awarded"), 28)]
)
def test_excluded_methods_are_configurable(season, methods, games):
    assert (
        sum(
            row.games
            for row in win_records(season, methods, include_winless=True).collect()
        )
        == games
    )


def test_best_teams_break_ties_by_wins_and_then_by_name(season):
    def get_best_by_gender(year, **options):
        return {
            row.gender: row.name
            for row in best_teams(win_records(season, **options), year).collect()
        }

    assert get_best_by_gender(2019) == {"male": "Arden", "female": "Arden"}
    assert get_best_by_gender(2019, decided_only=True) == {
        "male": "Arden",
        "female": "Brill",
    }
    assert get_best_by_gender(2018) == {"male": "Arden"}


def test_records_are_empty_when_no_match_has_a_winner(season):
    undecided = season.replace(matches=season.matches.filter("winner_id IS NULL"))
    records = win_records(undecided, include_winless=True)
    assert (records.count(), keep_if_any_decided(undecided, records).count()) == (2, 0)


def test_leaderboard_breaks_ties_at_cutoff_by_name(season):
    leaders = top_batters(batter_totals(season), year=2019, top=2)
    assert collect_rows(leaders.select("name", "strike_rate", "rank")) == [
        ("A2", 300.0, 1),
        ("A1", 200.0, 2),
    ]


def test_standard_sql_reports_write_expected_rows(spark, data_dir, tmp_path):
    output = TableFolder(spark, tmp_path)
    log = reporting.run_sql_reports(
        stored_tables(spark, data_dir), reporting.standard_report_files(), output
    )
    for name in reporting.STANDARD_REPORTS:
        assert_matches_sql(output.read(name), plain_sql.load_statement(name), data_dir)
    expected_log = [
        (name, position, "ok", output.read(name).count(), None)
        for position, name in enumerate(reporting.STANDARD_REPORTS, 1)
    ]
    assert collect_rows(log) == expected_log


def test_sql_reports_take_parameters_and_read_loaded_tables(spark, season, tmp_path):
    output = TableFolder(spark, tmp_path)
    reporting.run_sql_reports(
        season, reporting.standard_report_files(), output, {"year": 2018}
    )
    for name, expected in reporting.build_standard_reports(season, 2018).items():
        assert_same_rows(output.read(name), expected)


def test_failed_report_publishes_nothing_and_does_not_block_other_reports(
    spark, season, tmp_path
):
    sql_by_name = {
        "typo": "SELEC 1",
        "midway": "SELECT if(name = 'Corve', raise_error('no Corve'), name) AS name FROM teams",
        "sides": "-- Every side\n-- of every match.\nSELECT name FROM teams;\n",
        "nobody": "SELECT * FROM officials",
    }
    for name, sql in sql_by_name.items():
        (tmp_path / f"{name}.sql").write_text(sql)
    files = [tmp_path / f"{name}.sql" for name in ("missing", *sql_by_name)]
    log = reporting.run_sql_reports(
        season, files, TableFolder(spark, tmp_path / "out")
    ).collect()
    assert [(row.status, row.row_count, bool(row.message)) for row in log] == [
        *[("failed", None, True)] * 3,
        ("ok", 32, False),
        ("ok", 0, False),
    ]
    output = TableFolder(spark, tmp_path / "out")
    assert [name for name in sql_by_name if name in output] == ["sides", "nobody"]
    assert output.notes["sides"] == "Every side of every match."


def test_all_thirteen_tables_are_registered_as_views(spark, data_dir):
    spark.range(5).createOrReplaceTempView("registry")
    column_stats = {
        row[:2]: row[2:]
        for row in collect_rows(loads.register_store_tables(spark, data_dir))
    }
    spark_types = {
        "int64": "bigint",
        "int32": "int",
        "string": "string",
        "date32[day]": "date",
    }
    for name in TABLE_NAMES:
        table = pq.read_table(f"{data_dir}/stored_{name}.parquet")
        assert spark.table(name).count() == len(table)
        for field in table.schema:
            assert column_stats.pop((name, field.name)) == (
                spark_types[str(field.type)],
                len(table),
                table[field.name].null_count,
            )
    assert column_stats.pop(("matches", "outcome_id")) == (
        "bigint",
        *[spark.table("matches").count()] * 2,
    )
    assert column_stats.pop(("deliveries", "total_runs")) == (
        "int",
        *[spark.table("deliveries").count()] * 2,
    )
    assert {table for table, _ in column_stats} == {
        "meta",
        "officials",
        "registry",
        "outcome",
    }
    assert len(column_stats) == 12 and {
        stats[1:] for stats in column_stats.values()
    } == {(0, 0)}
