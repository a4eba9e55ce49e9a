"""Train a forecast model on earlier years and score later years with it."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.model import MatchTables
from stumpline.operators.forecasts.linear import LinearModel
from stumpline.scale.scratch import stash

FIRST_SCORED_YEAR = 2020


class Forecast(Protocol):
    """Interface implemented by each forecast module."""

    def examples(self, tables: MatchTables) -> DataFrame: ...

    def fit(self, training: DataFrame) -> LinearModel: ...

    def predict(self, model: LinearModel, examples: DataFrame, /) -> DataFrame: ...


def train_and_score(
    forecast: Forecast,
    tables: MatchTables,
    model_path: str,
    first_scored_year: int = FIRST_SCORED_YEAR,
) -> DataFrame:
    """Train on the years before `first_scored_year`, save the model to a new `model_path` and score the rest."""
    examples_df = stash(forecast.examples(tables))
    model = forecast.fit(examples_df.filter(F.col("year") < first_scored_year))
    model.save(str(model_path))
    return forecast.predict(
        model, examples_df.filter(F.col("year") >= first_scored_year)
    )


def score_with_saved_model(
    forecast: Forecast, tables: MatchTables, model_path: str
) -> DataFrame:
    """Score all examples from `tables` with a model saved by `train_and_score`."""
    return forecast.predict(
        LinearModel.load(str(model_path)), forecast.examples(tables)
    )
