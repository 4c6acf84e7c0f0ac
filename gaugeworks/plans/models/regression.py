"""Linear regression whose result is a SQL expression, so that predicting stays in generated code."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from gaugeworks.functions import with_columns

# Models learn from readings before this time and are judged on the rest.
TRAINING_END = datetime(2025, 3, 26)


@dataclass(frozen=True)
class LinearFit:
    """A fitted line and its root mean squared error on the training rows."""

    prediction: str
    training_error: float


def fit_linear(
    training: DataFrame, features: Sequence[str], label: str, ridge: float = 0.001
) -> LinearFit | None:
    """Ridge regression of one SQL expression on others, by the normal equations. None without training rows."""
    if training.isEmpty():
        return None
    named = {f"feature_{i}": f"double({feature})" for i, feature in enumerate(features)}
    rows = with_columns(training, label=f"double({label})", **named)
    vectors = VectorAssembler(inputCols=list(named), outputCol="features").transform(
        rows
    )
    model = LinearRegression(
        solver="normal", regParam=ridge, standardization=False
    ).fit(vectors)
    terms = (
        f"{float(weight)}D * ({feature})"
        for weight, feature in zip(model.coefficients, features)
    )
    return LinearFit(
        f"({model.intercept}D + {' + '.join(terms)})",
        model.summary.rootMeanSquaredError,
    )
