"""Linear and logistic regression with features defined as SQL expressions. Each fit scans its input only once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stumpline.scale.scratch import materialize

LinearModel = GeneralizedLinearRegressionModel


def fit_linear(
    examples: DataFrame, features: Sequence[str], label: str, penalty: float
) -> LinearModel:
    """Fit a ridge regression on the numeric expression `label`."""
    weighted_df = examples.selectExpr(f"array({', '.join(features)})", label, "1")
    return _fit_glm(weighted_df, len(features), "gaussian", penalty)


def fit_logistic(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    penalty: float,
    cell: Sequence[str],
) -> LinearModel:
    """Fit a logistic regression on the boolean expression `label`.

    The fit is iterative, so examples are first grouped by the `cell` expressions and averaged, with the row count
    as the weight. This keeps the cost per iteration independent of the input size.
    """
    cells = examples.groupBy(*map(F.expr, cell)).agg(
        F.expr(
            f"array({', '.join(f'avg({feature})' for feature in features)}) AS features"
        ),
        F.expr(f"avg(int({label})) AS label"),
        F.expr("count(*) AS weight"),
    )
    return _fit_glm(
        materialize(cells.select("features", "label", "weight")),
        len(features),
        "binomial",
        penalty,
    )


def linear_score(model: LinearModel, features: Sequence[str]) -> Column:
    """Return the linear predictor as a native column expression, which Spark compiles into the enclosing query."""
    terms = (
        f"{float(weight)!r}D * ({feature})"
        for weight, feature in zip(model.coefficients, features, strict=True)
    )
    return F.expr(" + ".join(terms)) + model.intercept


def predict_probability(model: LinearModel, features: Sequence[str]) -> Column:
    return 1 / (1 + F.exp(-linear_score(model, features)))


def _fit_glm(
    weighted_df: DataFrame, num_features: int, family: str, penalty: float
) -> LinearModel:
    """Fit a weighted GLM, prepending two neutral examples so that empty input still yields a baseline model."""
    neutral_df = weighted_df.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {num_features}) AS features",
        "double(id) AS label",
        "1D AS weight",
    )
    training_df = neutral_df.union(weighted_df).withColumn(
        "features", array_to_vector("features")
    )
    return GeneralizedLinearRegression(
        family=family, regParam=penalty, weightCol="weight", tol=1e-3
    ).fit(training_df)
