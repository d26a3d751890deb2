"""Linear models fitted with Spark and evaluated as native column expressions."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Predictions are rounded to this many decimals to mask floating-point differences caused by summation order.
PREDICTION_DECIMALS = 6

_REG_PARAM = 1e-3
# Features count as collinear if their correlation matrix has an eigenvalue below this.
_MIN_EIGENVALUE = 1e-11


class LinearModel(NamedTuple):
    intercept: float
    slopes: Mapping[str, float]

    def value(self) -> Column:
        return sum(
            (F.col(name) * slope for name, slope in self.slopes.items()),
            F.lit(self.intercept),
        )


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> LinearModel | None:
    """Fit ordinary least squares from covariances computed in one pass. Return None if there is no unique solution."""
    columns = [*features, target]
    covariances = ", ".join(f"covar_pop({x}, {y})" for x in features for y in columns)
    means, flat_covariances, all_features_vary = df.selectExpr(
        f"array({', '.join(f'avg({name})' for name in columns)})",
        f"array({covariances})",
        " AND ".join(f"min({name}) < max({name})" for name in features),
    ).collect()[0]
    if not all_features_vary:
        return None
    cov_matrix = np.reshape(flat_covariances, (len(features), len(columns)))
    stddevs = np.sqrt(np.diag(cov_matrix))
    correlations = cov_matrix[:, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlations).min() < _MIN_EIGENVALUE:
        return None
    slopes = np.linalg.solve(correlations, cov_matrix[:, -1] / stddevs) / stddevs
    return LinearModel(
        float(means[-1] - slopes @ means[:-1]), dict(zip(features, slopes.tolist()))
    )


def fit_ridge(
    df: DataFrame, features: Sequence[str], target: str, fallback: float
) -> LinearModel:
    """Fit a lightly regularized model that tolerates collinear features. It predicts `fallback` if `df` is empty."""
    min_target, max_target = df.agg(F.min(target), F.max(target)).collect()[0]
    if min_target == max_target:
        return LinearModel(fallback if min_target is None else float(min_target), {})
    model = LinearRegression(regParam=_REG_PARAM, solver="normal").fit(
        _assemble_training_data(df, features, target)
    )
    return LinearModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )


def fit_probability(df: DataFrame, features: Sequence[str], target: str) -> Column:
    """Return a boolean target's logistic regression probability, or its smoothed base rate if a class is missing."""
    row_count, positives = df.agg(F.count("*"), F.count_if(target)).collect()[0]
    if positives in (0, row_count):
        return F.lit((positives + 1) / (row_count + 2))
    model = LogisticRegression(regParam=_REG_PARAM, maxIter=30).fit(
        _assemble_training_data(df, features, target)
    )
    log_odds = LinearModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )
    return 1 / (1 + F.exp(-log_odds.value()))


def _assemble_training_data(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(df)
    return assembled_df.selectExpr("features", f"double({target}) AS label")
