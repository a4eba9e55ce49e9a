"""Test that sketches, quantiles, bootstrap intervals and clusters stay within their documented error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest

from stumpline import TableFolder
from stumpline.operators.players import census, intervals
from stumpline.queries import play, players
from stumpline.session import with_settings
from tests.support.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tests.support.sessions import LARGE_SCALE_CONF, sample_dir

EXACT_PLAYER_COUNTS = """
    SELECT gender, coalesce(year::VARCHAR, 'all'), count(*), count(DISTINCT batter.name),
           count(DISTINCT bowler.name), count(DISTINCT (batter.name, bowler.name))
    FROM {match_balls}
    JOIN stored_players batter ON batter.id = batter_id JOIN stored_players bowler ON bowler.id = bowler_id
    WHERE gender IS NOT NULL AND year IS NOT NULL AND batter.name IS NOT NULL AND bowler.name IS NOT NULL
    GROUP BY gender, ROLLUP (year)
"""
INNINGS_TOTALS = """
    SELECT match_type, year, list(total)
    FROM (SELECT match_type, year, sum(runs) AS total FROM {match_balls} GROUP BY match_type, year, inning_id)
    WHERE match_type IS NOT NULL AND year IS NOT NULL GROUP BY ALL
"""
SHOT_SHARES = """
    SELECT name, count(*), avg((runs_batter = 0)::INT), avg((runs_batter = 1)::INT), avg((runs_batter IN (4, 6))::INT)
    FROM stored_deliveries JOIN stored_players p ON p.id = batter_id
    WHERE runs_batter IS NOT NULL AND name IS NOT NULL GROUP BY name HAVING count(*) >= 60
"""


@pytest.fixture(params=["large_sample", "sample", "messy_as_if_large", "empty"])
def data_dir(request):
    return (
        sample_dir("sf0.1")
        if request.param == "large_sample"
        else request.getfixturevalue(request.param)
    )


def test_distinct_player_estimates_are_within_five_percent(spark, data_dir, tmp_path):
    estimates = sorted(
        collect_rows(players.approx_distinct_players(spark, data_dir, str(tmp_path)))
    )
    exact_counts = sorted(fetch_sql_rows(EXACT_PLAYER_COUNTS, data_dir))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_counts]
    for estimated_row, exact_row in zip(estimates, exact_counts):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)
    sketches_df = TableFolder(spark, tmp_path).read("player_sketches")
    assert_same_rows(census.estimate_distinct_players(sketches_df), estimates)


def test_innings_quantiles_are_observed_totals_within_rank_error(spark, data_dir):
    totals_by_group = {
        (match_type, year): totals
        for match_type, year, totals in fetch_sql_rows(INNINGS_TOTALS, data_dir)
    }
    rows = collect_rows(play.approx_innings_quantiles(spark, data_dir))
    assert len(rows) == len(totals_by_group)
    for match_type, year, num_innings, *estimates in rows:
        totals = totals_by_group[match_type, year]
        assert num_innings == len(totals) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            assert estimate in totals
            assert (
                sum(total < estimate for total in totals)
                <= (quantile + 0.01) * num_innings + 1
            )
            assert (
                sum(total <= estimate for total in totals)
                >= (quantile - 0.01) * num_innings - 1
            )


@pytest.mark.parametrize("source", ["sample", "messy_as_if_large", "empty"])
def test_intervals_match_bootstrap_with_more_resamples(spark, request, source):
    data_dir = request.getfixturevalue(source)
    innings_by_batter = defaultdict(list)
    for name, _, *score in fetch_sql_rows(
        "FROM {batter_innings} ORDER BY ALL", data_dir
    ):
        innings_by_batter[name].append(score)
    rows = collect_rows(players.strike_rate_intervals(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(
        name for name, scores in innings_by_batter.items() if len(scores) >= 10
    )

    num_mismatches, rng = 0, np.random.default_rng(0)
    for name, num_innings, rate, lower, upper in sorted(rows):
        runs, balls = np.array(innings_by_batter[name]).T
        assert (num_innings, rate) == (
            len(runs),
            pytest.approx(100 * runs.sum() / balls.sum()),
        ) and lower <= upper
        indices = rng.integers(num_innings, size=(10_000, num_innings))
        bounds = np.percentile(
            100 * runs[indices].sum(axis=1) / balls[indices].sum(axis=1),
            [0.5, 6, 94, 99.5],
        )
        num_mismatches += not (
            bounds[0] <= lower <= bounds[1] and bounds[2] <= upper <= bounds[3]
        )
    assert num_mismatches <= math.ceil(len(rows) / 100)


def test_hot_key_interval_matches_normal_approximation(spark):
    innings_df = spark.range(4_000_000).selectExpr(
        "'AN Other' AS name", "20 * (id % 2) AS runs", "10L AS balls"
    )
    [(_, num_innings, rate, lower, upper)] = collect_rows(
        intervals.strike_rate_intervals(innings_df)
    )
    assert (num_innings, rate) == (4_000_000, 100.0)
    assert (rate - lower, upper - rate) == pytest.approx(
        (1.96 * 100 / 2000,) * 2, rel=0.15
    )


def spread(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def min_clustering_cost(points):
    rng, costs = np.random.default_rng(0), []
    for _ in range(30):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(40):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(spread(points, labels))
    return min(costs)


def test_style_clustering_cost_is_near_optimal(spark, data_dir):
    rows = collect_rows(players.batter_style_clusters(spark, data_dir))
    assert_same_rows([row[:5] for row in rows], fetch_sql_rows(SHOT_SHARES, data_dir))
    assert len({row[2:] for row in rows}) == len({row[2:5] for row in rows})
    if rows:
        points = np.array([row[2:5] for row in rows])
        labels = np.array([row[5] for row in rows])
        assert set(labels) == {0, 1, 2, 3}
        assert spread(points, labels) <= 1.2 * min_clustering_cost(points)


@pytest.mark.parametrize(
    "query", [players.batter_style_clusters, players.strike_rate_intervals]
)
def test_randomized_queries_do_not_depend_on_partitioning(spark, sample, query):
    expected = sorted(collect_rows(query(spark, sample)))
    with with_settings(
        spark, {**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": "5"}
    ):
        assert sorted(collect_rows(query(spark, sample))) == expected
