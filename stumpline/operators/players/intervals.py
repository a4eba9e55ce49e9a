"""Bootstrap confidence intervals for strike rates, to separate real leaderboard gaps from sampling noise."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.functions.scoring import strike_rate
from stumpline.scale.sizing import spread
from stumpline.scale.workers import pickle_module_by_value

pickle_module_by_value(__name__)

MAX_DRAWS_PER_BATCH = 2_000_000


def strike_rate_intervals(
    innings: DataFrame,
    min_innings: int = 10,
    confidence: float = 0.95,
    resamples: int = 1000,
) -> DataFrame:
    """Compute `lower_rate` and `upper_rate` for each name in `innings` by resampling whole innings with replacement.

    A batter's innings are first aggregated into a histogram of scores (runs and balls). The number of possible
    scores is bounded, so even a name with billions of innings fits in one small row without downsampling. The
    random generator is seeded from the name, which makes the result reproducible.
    """
    score_counts = innings.groupBy("name", "runs", "balls").agg(
        F.count("*").alias("times")
    )
    frequency = F.col("times")
    batters = score_counts.groupBy("name").agg(
        F.sum(frequency).alias("innings_batted"),
        strike_rate(
            F.sum(frequency * F.col("runs")), F.sum(frequency * F.col("balls"))
        ).alias("strike_rate"),
        F.sort_array(F.collect_list(F.struct("runs", "balls", "times"))).alias(
            "scores"
        ),
    )

    @F.pandas_udf("lower_rate double, upper_rate double")
    def compute_interval(
        seeds: pd.Series, runs: pd.Series, balls: pd.Series, frequencies: pd.Series
    ) -> pd.DataFrame:
        rates = [
            np.sort(_bootstrap_strike_rates(*batter, resamples))
            for batter in zip(seeds, runs, balls, frequencies)
        ]
        tail = int(resamples * (1 - confidence) / 2)
        return pd.DataFrame(
            [(samples[tail], samples[-1 - tail]) for samples in rates],
            columns=["lower_rate", "upper_rate"],
        )

    qualified = spread(
        batters.where(F.col("innings_batted") >= min_innings), F.xxhash64("name")
    )
    bounds = compute_interval(
        F.xxhash64("name"), "scores.runs", "scores.balls", "scores.times"
    )
    return qualified.withColumn("bounds", bounds).select(
        "name", "innings_batted", "strike_rate", "bounds.*"
    )


def _bootstrap_strike_rates(
    seed: int,
    runs: np.ndarray,
    balls: np.ndarray,
    frequencies: np.ndarray,
    resamples: int,
) -> np.ndarray:
    """Bootstrap strike rates from multinomial score counts, which is equivalent to resampling individual innings."""
    rng = np.random.default_rng(abs(seed))
    num_innings = int(frequencies.sum())
    batch_size = max(1, MAX_DRAWS_PER_BATCH // len(frequencies))
    rates = []
    for offset in range(0, resamples, batch_size):
        counts = rng.multinomial(
            num_innings, frequencies / num_innings, min(batch_size, resamples - offset)
        )
        rates.append(100 * (counts @ runs) / (counts @ balls))
    return np.concatenate(rates)
