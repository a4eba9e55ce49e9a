"""Rain-rule resource table: expected remaining runs by overs left and wickets down."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.functions.scoring import WICKETS_PER_INNINGS
from stumpline.model import MatchTables
from stumpline.operators.play.innings import first_innings_overs

# Unobserved cells are imputed with a heuristic and given a low weight, so observed cells dominate the fit.
UNOBSERVED_WEIGHT = 0.01
MAX_ITERATIONS = 2000
TOLERANCE = 1e-3


def aggregate_resource_cells(tables: MatchTables, overs: int = 20) -> DataFrame:
    """Return the count and mean remaining runs per start-of-over state, for first innings limited to `overs`."""
    return (
        first_innings_overs(tables, limit=overs)
        .filter(F.col("over_number").between(0, overs - 1))
        .selectExpr(
            "overs - over_number AS overs_left",
            "total_wickets - wickets AS wickets_down",
            "final_total - total_runs + runs AS runs_to_come",
        )
        .filter(F.col("wickets_down") < WICKETS_PER_INNINGS)
        .groupBy("overs_left", "wickets_down")
        .agg(
            F.count("*").alias("observations"), F.avg("runs_to_come").alias("mean_runs")
        )
    )


def build_resource_table(
    tables: MatchTables, overs: int = 20, max_iter: int = MAX_ITERATIONS
) -> DataFrame:
    """Build the full grid, with `expected_runs` non-decreasing in overs left and non-increasing in wickets down.

    Spark aggregates all overs into at most `overs` x 10 cell means. The table is their weighted isotonic regression,
    which alternates between rows and columns until it converges or reaches `max_iter` iterations.
    """
    shape = (overs, WICKETS_PER_INNINGS)
    counts = np.zeros(shape, dtype=np.int64)
    means = np.zeros(shape)
    for cell in aggregate_resource_cells(tables, overs).collect():
        # Reverse the wickets axis so that resources increase along both axes.
        index = cell.overs_left - 1, WICKETS_PER_INNINGS - 1 - cell.wickets_down
        counts[index], means[index] = cell.observations, cell.mean_runs

    overs_left, wickets_in_hand = np.indices(shape) + 1
    resources = overs_left * np.sqrt(wickets_in_hand)
    imputed = resources * (counts * means).sum() / max((counts * resources).sum(), 1)
    fitted = fit_isotonic_grid(
        np.where(counts > 0, means, imputed),
        np.maximum(counts, UNOBSERVED_WEIGHT),
        max_iter,
    )
    grid = {
        "overs_left": overs_left.astype(np.int32),
        "wickets_down": (WICKETS_PER_INNINGS - wickets_in_hand).astype(np.int32),
        "observations": counts,
        "expected_runs": np.maximum(fitted, 0.0),
    }
    return tables.overs.sparkSession.createDataFrame(
        pa.table({name: values.ravel() for name, values in grid.items()})
    )


def fit_isotonic_grid(
    values: np.ndarray, weights: np.ndarray, max_iter: int = MAX_ITERATIONS
) -> np.ndarray:
    """Fit a weighted isotonic regression that is non-decreasing along both axes (Dykstra and Robertson, 1982)."""
    row_correction = np.zeros_like(values)
    column_correction = np.zeros_like(values)
    for _ in range(max_iter):
        row_fit = _fit_isotonic_rows(values + column_correction, weights)
        row_correction = row_fit - values - column_correction
        column_fit = _fit_isotonic_rows((values + row_correction).T, weights.T).T
        column_correction = column_fit - values - row_correction
        if np.abs(column_fit - row_fit).max() < TOLERANCE:
            break
    return np.maximum.accumulate(np.maximum.accumulate(column_fit, axis=0), axis=1)


def _fit_isotonic_rows(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to each row with the weighted pool adjacent violators algorithm (PAVA)."""
    fitted = []
    for row_values, row_weights in zip(values.tolist(), weights.tolist()):
        pools: list[tuple[float, float, int]] = []
        for mean, weight in zip(row_values, row_weights):
            size = 1
            while pools and pools[-1][0] > mean:
                prev_mean, prev_weight, prev_size = pools.pop()
                mean = (mean * weight + prev_mean * prev_weight) / (
                    weight + prev_weight
                )
                weight, size = weight + prev_weight, size + prev_size
            pools.append((mean, weight, size))
        fitted.append([mean for mean, _, size in pools for _ in range(size)])
    return np.array(fitted)
