"""Scalability tests: deliveries are shuffled few times and task sizes stay bounded as the tables grow."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stumpline import TableFolder
from stumpline.operators.context import join_deliveries_to_matches
from stumpline.operators.documents.assembling import build_match_documents
from stumpline.operators.repairs.edits import remap_foreign_keys, exclude_ids
from stumpline.plans.reporting import run_sql_reports
from stumpline.queries import loads, quality
from stumpline.queries.inputs import stored_tables
from stumpline.scale import pruning
from stumpline.scale.sizing import ROWS_PER_TASK_CONF
from stumpline.scale.skew import ROWS_PER_KEY_CONF
from stumpline.session import with_settings
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.messy_tables import write_stored_tables

BALLS, TASKS = 3700, 37


@pytest.fixture
def season(spark, tmp_path):
    """Two matches, planned as large tables. The second's first over references a batter from the first match."""
    tables = {
        "matches": [{"id": match, "player_of_match_id": match} for match in (0, 1)],
        "teams": [
            {"id": match, "matches_id": match, "name": "Arden"} for match in (0, 1)
        ],
        "players": [{"id": match, "team_id": match, "name": "Ash"} for match in (0, 1)],
        "innings": [{"id": match, "matches_id": match} for match in (0, 1)],
        "overs": [{"id": over, "inning_id": over % 2} for over in range(BALLS // 10)],
        "deliveries": [
            {
                "id": ball,
                "over_id": ball // 10,
                "batter_id": 0 if ball < 20 else ball // 10 % 2,
                "runs_batter": 1,
            }
            for ball in range(BALLS)
        ],
        "wickets": [{"id": 0, "delivery_id": 0, "player_out_id": 0}],
    }
    with with_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            ROWS_PER_TASK_CONF: str(BALLS // TASKS),
        },
    ):
        yield write_stored_tables(tmp_path, tables)


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Capture the physical plan of every Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        plans.append(capsys.readouterr().out)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


def count_shuffles_per_ball_scan(*plans):
    """Return the number of shuffles downstream of each deliveries scan that reads `runs_batter`."""
    counts, stack = [], []
    for line in "".join(plans).splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        stack = [
            *((level, ancestor) for level, ancestor in stack if level < depth),
            (depth, node),
        ]
        if re.match(r"FileScan parquet \[[^\]]*runs_batter", node):
            counts.append(sum(ancestor.startswith("Exchange") for _, ancestor in stack))
    return counts


def test_export_shuffles_deliveries_twice(spark, season, written_plans):
    exported_df = loads.export_match_documents(spark, season)
    assert collect_rows(exported_df.select("n_deliveries")) == [(BALLS // 2,)] * 2
    assert sum(count_shuffles_per_ball_scan(*written_plans)) == 2


def test_export_sizes_tasks_without_counting_deliveries(
    spark, season, written_plans, monkeypatch
):
    df_class = type(spark.range(0))
    counted_files, original_count = [], df_class.count
    monkeypatch.setattr(
        df_class,
        "count",
        lambda df: counted_files.extend(df.inputFiles()) or original_count(df),
    )
    with with_settings(spark, {ROWS_PER_KEY_CONF: "500"}):
        loads.export_match_documents(spark, season)
    assert not any("stored_deliveries" in file for file in counted_files)
    exchange_match = re.search(
        r"Exchange hashpartitioning\(stretch#\d+L, (\d+)\)", written_plans[-1]
    )
    assert int(exchange_match[1]) == pytest.approx(TASKS, rel=0.1)


@pytest.mark.parametrize(("rows_per_key", "salted"), [(BALLS, False), (500, True)])
def test_delivery_and_wicket_name_lookups_share_one_players_scan(
    spark, season, capsys, rows_per_key, salted
):
    with with_settings(
        spark,
        {
            ROWS_PER_KEY_CONF: str(rows_per_key),
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        documents_df = build_match_documents(stored_tables(spark, season))
        assert [row.n_deliveries for row in documents_df.collect()] == [BALLS // 2] * 2
        documents_df.explain()
    executed_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    # The other two scans are for the rosters and the players of the match.
    assert executed_plan.count("stored_players.parquet") == 3
    assert ("LocalTableScan [player" in executed_plan) == salted


@pytest.mark.parametrize("words", [1, pruning.SIEVE_WORDS])
def test_unedited_deliveries_skip_shuffle_even_with_saturated_key_filter(
    spark, season, capsys, monkeypatch, words
):
    monkeypatch.setattr(pruning, "SIEVE_WORDS", words)
    tables = stored_tables(spark, season)
    filtered_df = exclude_ids(
        tables.deliveries, "over_id", tables.overs.filter("id BETWEEN 5 AND 44")
    )
    mapping_df = tables.players.filter("id = 0").selectExpr("id", "7L AS new_id")
    edited_df = remap_foreign_keys(
        tables, "players", mapping_df, tables.replace(deliveries=filtered_df)
    )["deliveries"]
    edited_df.explain()
    assert 0 in count_shuffles_per_ball_scan(capsys.readouterr().out)
    expected_df = tables.deliveries.filter("over_id NOT BETWEEN 5 AND 44").replace(
        0, 7, "batter_id"
    )
    assert_same_rows(edited_df, expected_df)


def test_profile_keys_handles_mixed_types_and_merges_adjacent_ranges(spark):
    df = spark.createDataFrame(
        [(0, "a"), (1, "a"), (64, "a"), (None, "a")], "number long, text string"
    )
    assert pruning.profile_keys(df, "number", "text") == {
        "number": pruning.KeyProfile(
            ((0, 127),), has_null=True, rows=4, most_per_key=2
        ),
        "text": pruning.KeyProfile(
            (("a", "a"),), has_null=False, rows=4, most_per_key=4
        ),
    }
    assert pruning.profile_keys(df.limit(0), "number") == {
        "number": pruning.KeyProfile((), False, 0, 0)
    }


@pytest.mark.parametrize("profiled", [False, True])
@pytest.mark.parametrize("over", ["over_id", "least(over_id, 99)"])
def test_delivery_match_join_bounds_task_size_even_with_skewed_overs(
    spark, season, over, profiled
):
    tables = stored_tables(spark, season)
    tables = tables.replace(
        deliveries=tables.deliveries.withColumn("over_id", F.expr(over))
    )
    if profiled:
        profile = pruning.profile_keys(tables.deliveries, "over_id")["over_id"]
        tables = tables.with_profiles({("deliveries", "over_id"): profile})
    with with_settings(spark, {ROWS_PER_KEY_CONF: "20"}):
        partition_counts_df = (
            join_deliveries_to_matches(tables, "year")
            .groupBy(F.spark_partition_id())
            .count()
        )
        sizes = [size for _, size in collect_rows(partition_counts_df)]
    assert sum(sizes) == BALLS and max(sizes) <= 3 * BALLS // TASKS


def test_foreign_key_check_bounds_task_size(spark, season, capsys):
    audit_df = quality.check_foreign_keys(spark, season)
    audit_df.explain()
    task_counts = re.findall(
        r"Exchange hashpartitioning\(id#\d+L, (\d+)\), REPARTITION_BY_NUM",
        capsys.readouterr().out,
    )
    assert max(map(int, task_counts), default=0) >= TASKS
    bowler_audit_df = audit_df.filter("column_name = 'bowler_id'").select(
        "null_links", "orphans", "missing_parents"
    )
    assert collect_rows(bowler_audit_df) == [(BALLS, 0, 0)]


def test_sql_reports_bound_task_size_and_restore_session_conf(spark, season, tmp_path):
    report_path = tmp_path / "tasks.sql"
    report_path.write_text(
        "SELECT spark_partition_id() AS task FROM (SELECT * FROM deliveries DISTRIBUTE BY id)"
    )
    tables = stored_tables(spark, season)
    output = TableFolder(spark, tmp_path / "reports")
    original_conf = spark.conf.getAll
    run_sql_reports(tables, [report_path], output)
    assert spark.conf.getAll == original_conf
    sizes = [
        size for _, size in collect_rows(output.read("tasks").groupBy("task").count())
    ]
    assert sum(sizes) == BALLS and max(sizes) <= 3 * BALLS // TASKS


def test_relinking_shuffles_only_candidate_deliveries_once(
    spark, season, written_plans
):
    report_df = quality.relink_to_own_match(spark, season)
    assert_same_rows(
        report_df, [(ball, "batter", 1, 0, "Ash", 1) for ball in range(10, 20)]
    )
    assert sum(
        count_shuffles_per_ball_scan(*written_plans)
    ) == 1 and count_shuffles_per_ball_scan(written_plans[-1]) == [0, 0]
