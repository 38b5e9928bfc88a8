"""Linear regression: exact least squares for inference and ridge regression for forecasting."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_MIN_EIGENVALUE = 1e-11


@dataclass(frozen=True)
class LeastSquaresFit:
    """An OLS result. Without a unique solution, all fields but ``row_count`` are None or empty."""

    row_count: int
    intercept: float | None = None
    slopes: tuple[float, ...] = ()
    r_squared: float | None = None
    rmse: float | None = None


def fit_least_squares(
    df: DataFrame, target: str, features: Sequence[str]
) -> LeastSquaresFit:
    """Fit ordinary least squares from covariances that Spark aggregates in a single pass."""
    columns = [*features, target]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    row_count, means, has_variance, pair_covariances = (
        df.dropna(subset=columns)
        .agg(
            F.count("*"),
            F.array(*[F.avg(name) for name in columns]),
            F.array(*[F.min(name) < F.max(name) for name in columns]),
            F.array(*[F.covar_pop(columns[i], columns[j]) for i, j in index_pairs]),
        )
        .first()
    )
    if row_count <= len(features) or not all(has_variance[:-1]):
        return LeastSquaresFit(row_count)
    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), pair_covariance in zip(index_pairs, pair_covariances):
        covariance[i, j] = covariance[j, i] = (
            pair_covariance if has_variance[j] else 0.0
        )
    stddevs = np.sqrt(np.diag(covariance)[:-1])
    correlation = covariance[:-1, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlation)[0] < _MIN_EIGENVALUE:
        return LeastSquaresFit(row_count)
    slopes = np.linalg.solve(correlation, covariance[:-1, -1] / stddevs) / stddevs
    residual_variance = max(covariance[-1, -1] - slopes @ covariance[:-1, -1], 0.0)
    return LeastSquaresFit(
        row_count=row_count,
        intercept=float(means[-1] - slopes @ means[:-1]),
        slopes=tuple(slopes.tolist()),
        r_squared=(
            float(1 - residual_variance / covariance[-1, -1])
            if has_variance[-1]
            else None
        ),
        rmse=float(np.sqrt(residual_variance)),
    )


def fit_ridge(
    df: DataFrame,
    target: Column,
    features: Sequence[Column],
    weight: Column | None = None,
    penalty: float = 1e-3,
) -> Column:
    """Fit a ridge regression and return its prediction as an expression over the features.

    The penalty keeps the fit defined for constant or collinear features. Empty input predicts 0.
    """
    features = [feature.cast("double") for feature in features]
    training_df = df.select(
        array_to_vector(F.array(*features)).alias("features"),
        target.alias("label"),
        (F.lit(1.0) if weight is None else weight).alias("weight"),
    )
    if training_df.isEmpty():
        return F.lit(0.0)
    model = LinearRegression(solver="normal", regParam=penalty, weightCol="weight").fit(
        training_df
    )
    terms = [
        feature * float(slope) for feature, slope in zip(features, model.coefficients)
    ]
    return sum(terms, F.lit(model.intercept))
