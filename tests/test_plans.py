"""Physical plan tests for large tables: scans, shuffles and operators that must not appear."""

import re

import pytest

from stumpline.queries import documents, inputs, loads, play, players, teams
from stumpline.session import with_settings
from tests.support.sessions import sample_dir

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that gets a query's physical plan as if all inputs were too large to broadcast."""

    def explain(query, data_dir=None):
        with with_settings(
            spark, {**NO_BROADCASTS, "spark.sql.maxMetadataStringLength": "2000"}
        ):
            query(spark, data_dir or sample_dir("sf0.001")).explain()
        return capsys.readouterr().out

    return explain


def find_table_scans(plan, table):
    scans = [line for line in plan.splitlines() if "FileScan" in line and table in line]
    assert scans
    return scans


@pytest.mark.parametrize(
    "query", [teams.team_win_records, teams.best_teams, players.strike_rate_leaders]
)
def test_standard_reports_avoid_broadcasts_python_udfs_and_single_partition_shuffles(
    plan_of, query
):
    assert not re.search(
        "Broadcast|Python|Arrow|Exchange SinglePartition", plan_of(query)
    )


def test_leaderboard_prunes_delivery_columns_and_limits_before_ranking(plan_of):
    plan = plan_of(players.strike_rate_leaders)
    [scan] = find_table_scans(plan, "stored_deliveries")
    assert "struct<over_id:bigint,batter_id:bigint,runs_batter:int>" in scan
    assert plan.index("Window") < plan.index("TakeOrderedAndProject")


@pytest.mark.parametrize("query", [teams.best_teams, players.strike_rate_leaders])
def test_year_filter_is_pushed_down_to_matches_scan(plan_of, query):
    for scan in find_table_scans(plan_of(query), "stored_matches"):
        assert (
            "GreaterThanOrEqual(match_date,2019-01-01)" in scan
            and "LessThanOrEqual(match_date,2019-12-31)" in scan
        )


def test_leaderboard_on_store_scans_one_year_partition_without_joins(
    spark, plan_of, tmp_path
):
    loads.load_match_folder(spark, sample_dir("sf0.001"), str(tmp_path))
    plan = plan_of(players.strike_rate_leaders, str(tmp_path))
    [scan] = find_table_scans(plan, "parquet")
    assert (
        re.search(r"PartitionFilters: \[[^\]]*year#\d+ = 2019", scan)
        and "Join" not in plan
    )


def test_best_teams_applies_partial_window_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(teams.best_teams))


@pytest.mark.parametrize(
    "query",
    [documents.flatten_matches, documents.flatten_deliveries, documents.flatten_extras],
)
def test_flattening_parses_json_once_without_shuffling_by_key(plan_of, query):
    plan = plan_of(query)
    assert plan.count("Generate explode(array(from_json") == 1
    assert not re.search("hashpartitioning|Join|Python|Arrow", plan)


def test_deliveries_are_partially_aggregated_before_shuffle(plan_of):
    lines = plan_of(play.scoring_cube).splitlines()
    [scan] = find_table_scans("\n".join(lines), "stored_deliveries")
    downstream_nodes = [
        line
        for line in lines[: lines.index(scan)]
        if "Exchange" in line or "Aggregate" in line
    ]
    assert "partial_sum" in downstream_nodes[-1]


def test_archives_are_extracted_once_without_shuffling_members(plan_of):
    plan = plan_of(inputs.archive_members)
    assert (
        plan.count("MapInArrow") == 1
        and "Exchange" not in plan[: plan.index("MapInArrow")]
    )
