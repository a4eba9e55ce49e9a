"""Test that forecasts beat their baselines on held-out years and are free of data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stumpline.operators.forecasts import chase, innings_total, match_winner
from stumpline.operators.forecasts.rain_table import fit_isotonic_grid
from stumpline.plans.training import score_with_saved_model, train_and_score
from stumpline.queries import forecasts
from stumpline.queries.inputs import stored_tables
from tests.support.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tests.support.sessions import sample_dir

CHASE_BALLS = """
    SELECT delivery_id, m.id, chaser.name = winner.name, year(match_date) >= 2020
    FROM {chase_progress} p
    JOIN stored_matches m ON m.id = p.matches_id
    JOIN {scored_balls} b ON b.id = delivery_id
    JOIN stored_innings i ON i.id = b.inning_id
    JOIN stored_teams chaser ON chaser.id = i.team_id
    JOIN stored_teams winner ON winner.id = m.winner_id
    WHERE match_date IS NOT NULL
"""
FIRST_INNINGS = "{innings_totals} i JOIN stored_matches m ON m.id = i.matches_id AND innings_no = 1 AND overs > 0"
LATER_OVERS = f"""
    WITH earlier AS (SELECT overs, runs FROM {FIRST_INNINGS} WHERE year(match_date) < 2020)
    SELECT over_id, inning_id, total_runs, i.runs,
           coalesce((SELECT avg(runs) FROM earlier WHERE earlier.overs = m.overs), (SELECT avg(runs) FROM earlier))
    FROM {FIRST_INNINGS} JOIN {{over_progression}} USING (inning_id) WHERE year(match_date) >= 2020
"""
LATER_GAMES = """
    SELECT matches_id, team_a, team_b, winner = team_a FROM {games}
    WHERE winner IS NOT NULL AND gender IS NOT NULL AND year >= 2020
"""
RAIN_OBSERVATIONS = f"""
    SELECT 20 - over_number::BIGINT, total_wickets - o.wickets AS down, i.runs - total_runs + o.runs
    FROM {FIRST_INNINGS} JOIN {{over_progression}} o USING (inning_id)
    WHERE overs = 20 AND over_number BETWEEN 0 AND 19 AND down <= 9
"""


@pytest.fixture(params=["sf0.1", "sf0.01", "messy_as_if_large", "empty"])
def case(request):
    """Return a data directory and whether its data is realistic enough to evaluate accuracy."""
    is_realistic = request.param.startswith("sf")
    return (
        sample_dir(request.param)
        if is_realistic
        else request.getfixturevalue(request.param)
    ), is_realistic


def test_chase_win_probability(spark, case):
    data_dir, is_realistic = case
    rows = collect_rows(forecasts.chase_win_probability(spark, data_dir))
    balls = fetch_sql_rows(CHASE_BALLS, data_dir)
    assert_same_rows([row[:3] for row in rows], [ball[:3] for ball in balls if ball[3]])
    assert all(0 <= row[3] <= 1 for row in rows)
    if is_realistic:
        base_rate = np.mean([won for _, _, won, is_holdout in balls if not is_holdout])
        won, probability = np.array([row[2:] for row in rows]).T
        assert np.mean((probability - won) ** 2) <= 0.7 * np.mean(
            (base_rate - won) ** 2
        )


def test_innings_total_forecast(spark, case):
    data_dir, is_realistic = case
    rows = collect_rows(forecasts.innings_total_forecast(spark, data_dir))
    overs = fetch_sql_rows(LATER_OVERS, data_dir)
    assert_same_rows([row[:4] for row in rows], [over[:4] for over in overs])
    assert all(projected >= score for _, _, score, _, projected in rows)
    if is_realistic:
        assert np.mean([abs(row[4] - row[3]) for row in rows]) <= 0.75 * np.mean(
            [abs(row[4] - row[3]) for row in overs]
        )


def test_match_winner_forecast(spark, case):
    data_dir, is_realistic = case
    rows = collect_rows(forecasts.match_winner_forecast(spark, data_dir))
    assert_same_rows([row[:4] for row in rows], fetch_sql_rows(LATER_GAMES, data_dir))
    assert all(0 <= row[4] <= 1 for row in rows)
    if is_realistic:
        assert (
            np.mean([(probability - won) ** 2 for *_, won, probability in rows]) <= 0.22
        )


def test_rain_resource_table(spark, case):
    data_dir, is_realistic = case
    rows = sorted(collect_rows(forecasts.rain_resource_table(spark, data_dir)))
    assert [row[:2] for row in rows] == [
        (overs_left, wickets_lost)
        for overs_left in range(1, 21)
        for wickets_lost in range(10)
    ]
    grid = np.array([row[3] for row in rows]).reshape(20, 10)
    assert (
        grid.min() >= 0
        and np.diff(grid, axis=0).min() >= 0
        and np.diff(grid, axis=1).max() <= 0
    )

    runs_by_cell = {row[:2]: [] for row in rows}
    for *cell, runs in fetch_sql_rows(RAIN_OBSERVATIONS, data_dir):
        runs_by_cell[tuple(cell)].append(runs)
    assert [row[2] for row in rows] == [len(runs) for runs in runs_by_cell.values()]
    if is_realistic:
        squared_error = sum(
            ((np.array(runs_by_cell[row[:2]]) - row[3]) ** 2).sum() for row in rows
        )
        assert squared_error <= 1.15 * sum(
            np.var(runs) * len(runs) for runs in runs_by_cell.values() if runs
        )


def test_isotonic_grid_pools_only_cells_that_violate_monotonicity():
    fitted = fit_isotonic_grid(
        np.array([[4.0, 0.0], [1.0, 9.0]]), np.array([[2.0, 1.0], [1.0, 1.0]])
    )
    assert fitted == pytest.approx(np.array([[2.25, 2.25], [2.25, 9.0]]), abs=0.01)


@pytest.mark.parametrize("forecast", [chase, innings_total, match_winner])
def test_saved_model_reproduces_predictions(spark, sample, tmp_path, forecast):
    tables = stored_tables(spark, sample)
    predictions = collect_rows(train_and_score(forecast, tables, tmp_path / "model"))
    rescored = {
        row[0]: row
        for row in collect_rows(
            score_with_saved_model(forecast, tables, tmp_path / "model")
        )
    }
    assert_same_rows(predictions, [rescored[row[0]] for row in predictions])


@pytest.mark.parametrize(("forecast", "innings_no"), [(innings_total, 1), (chase, 2)])
def test_later_overs_do_not_leak_into_forecasts(
    spark, sample, tmp_path, forecast, innings_no
):
    tables = stored_tables(spark, sample)
    later_overs_sql = f"""
        SELECT o.id FROM stored_overs o JOIN {{innings_totals}} USING (inning_id)
        JOIN stored_matches m ON m.id = matches_id WHERE innings_no = {innings_no} AND year(match_date) >= 2020
        QUALIFY row_number() OVER (PARTITION BY inning_id ORDER BY o.id) > 3
    """
    later_overs_df = spark.createDataFrame(
        fetch_sql_rows(later_overs_sql, sample), "id long"
    )
    truncated_tables = tables.replace(
        overs=tables.overs.join(later_overs_df, "id", "left_anti")
    )
    full_predictions = {
        row[0]: row[-1]
        for row in collect_rows(train_and_score(forecast, tables, tmp_path / "full"))
    }
    truncated_predictions = {
        row[0]: row[-1]
        for row in collect_rows(
            train_and_score(forecast, truncated_tables, tmp_path / "cut")
        )
    }
    assert 0 < len(truncated_predictions) < len(full_predictions)
    assert truncated_predictions == pytest.approx(
        {key: full_predictions[key] for key in truncated_predictions}
    )


def test_same_day_and_later_results_do_not_leak_into_winner_forecasts(
    spark, sample, tmp_path
):
    tables = stored_tables(spark, sample)
    [(cutoff_date,)] = fetch_sql_rows(
        "SELECT min(match_date) FROM {game_sides} WHERE won AND year = 2021", sample
    )
    losers_df = tables.teams.join(
        tables.matches.selectExpr("winner_id AS id"), "id", "left_anti"
    )
    flipped_results_df = tables.matches.join(
        losers_df.groupBy(F.col("matches_id").alias("id")).agg(
            F.min("id").alias("loser")
        ),
        "id",
        "left",
    )
    flipped_results_df = flipped_results_df.withColumn(
        "winner_id",
        F.when(F.col("match_date") >= cutoff_date, F.col("loser")).otherwise(
            F.col("winner_id")
        ),
    )

    def forecast_through_cutoff(matches_df, folder):
        scored_df = train_and_score(
            match_winner, tables.replace(matches=matches_df), tmp_path / folder
        )
        match_ids_df = tables.matches.filter(
            F.col("match_date") <= cutoff_date
        ).selectExpr("id AS matches_id")
        return scored_df.join(match_ids_df, "matches_id").select(
            "matches_id", "a_win_probability"
        )

    assert_same_rows(
        forecast_through_cutoff(flipped_results_df, "upset"),
        forecast_through_cutoff(tables.matches, "real"),
    )
