"""Per-group linear regression.

Spark aggregates each group, regardless of size, into a small moment matrix. Only those matrices
are sent to Python, where they are solved in batches.
"""

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    avg,
    col,
    count,
    expr,
    lit,
    sqrt,
    var_pop,
    when,
    zip_with,
)

from demandlab.operators.blocks import from_matrix, to_matrix

_MIN_EIGENVALUE = 1e-11


def fit_linear(
    df: DataFrame, by: Sequence[str], features: Sequence[Column], label: Column
) -> DataFrame:
    """Fit ordinary least squares; return ``n``, ``intercept``, ``coefficients`` and ``rmse``.

    All but ``n`` are null if a feature is constant or collinear with the others. Moments are
    mean-centered for numerical stability when features are far from zero.
    """
    feature_names, df = _select_indexed_features(df, by, features, label)
    moments = df.groupBy(*by).agg(
        count("*").alias("n"),
        *_moments(feature_names, "covar_pop({}, {})"),
        array(*map(avg, feature_names)).alias("means"),
        avg("y").alias("label_mean"),
        var_pop("y").alias("label_variance"),
    )
    solve_udf = arrow_udf(_solve_if_unique, "array<double>")
    solved = moments.withColumn("coefficients", solve_udf("triangle", "target"))
    residual_variance = col("label_variance") - _dot("coefficients", "target")
    return solved.select(
        *by,
        "n",
        (col("label_mean") - _dot("coefficients", "means")).alias("intercept"),
        "coefficients",
        sqrt(when(residual_variance < 0, 0.0).otherwise(residual_variance)).alias(
            "rmse"
        ),
    )


def fit_ridge(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[Column],
    label: Column,
    penalty: float,
) -> DataFrame:
    """Fit ridge regression with the given L2 ``penalty``; return ``n`` and ``coefficients``."""
    if penalty <= 0:
        raise ValueError(f"penalty must be positive, not {penalty}")

    def solve(triangle: pa.Array, target: pa.Array) -> pa.Array:
        matrices, targets = _build_normal_equations(triangle, target)
        matrices += penalty * np.eye(targets.shape[1])
        return from_matrix(np.linalg.solve(matrices, targets[..., None])[..., 0])

    feature_names, df = _select_indexed_features(df, by, features, label)
    moments = df.groupBy(*by).agg(
        count("*").alias("n"), *_moments(feature_names, "sum({} * {})")
    )
    coefficients = arrow_udf(solve, "array<double>")("triangle", "target")
    return moments.select(*by, "n", coefficients.alias("coefficients"))


def _select_indexed_features(
    df: DataFrame, by: Sequence[str], features: Sequence[Column], label: Column
) -> tuple[list[str], DataFrame]:
    names = [f"x{index}" for index in range(len(features))]
    columns = [
        value.cast("double").alias(n)
        for n, value in zip([*names, "y"], [*features, label])
    ]
    return names, df.select(*by, *columns)


def _moments(names: list[str], template: str) -> list[Column]:
    def aggregate_pairs(pairs: Sequence[tuple[str, str]]) -> Column:
        return expr(f"array({', '.join(template.format(*pair) for pair in pairs)})")

    return [
        aggregate_pairs(list(itertools.combinations_with_replacement(names, 2))).alias(
            "triangle"
        ),
        aggregate_pairs([(name, "y") for name in names]).alias("target"),
    ]


def _dot(left: str, right: str) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda a, b: a + b
    )


def _build_normal_equations(
    triangle: pa.Array, target: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    targets = to_matrix(target)
    rows, columns = np.triu_indices(targets.shape[1])
    matrices = np.zeros((*targets.shape, targets.shape[1]))
    matrices[:, rows, columns] = matrices[:, columns, rows] = to_matrix(triangle)
    return matrices, targets


def _solve_if_unique(triangle: pa.Array, target: pa.Array) -> pa.Array:
    covariances, targets = _build_normal_equations(triangle, target)
    stddevs = np.sqrt(np.diagonal(covariances, axis1=1, axis2=2))
    with np.errstate(all="ignore"):
        correlations = covariances / (stddevs[:, :, None] * stddevs[:, None, :])
        correlations[~np.isfinite(correlations).all(axis=(1, 2))] = 0.0
        is_full_rank = np.linalg.eigvalsh(correlations)[:, 0] > _MIN_EIGENVALUE
        correlations[~is_full_rank] = np.eye(targets.shape[1])
        solutions = (
            np.linalg.solve(correlations, (targets / stddevs)[..., None])[..., 0]
            / stddevs
        )
    return from_matrix(solutions).take(
        pa.array(np.arange(len(solutions)), mask=~is_full_rank)
    )
