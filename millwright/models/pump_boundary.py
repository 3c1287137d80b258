"""Fit a linear decision boundary between normal and malfunctioning pumps."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_samp, struct, when

from millwright.feeds.pumps import is_failing
from millwright.functions.numbers import finite_columns
from millwright.sources.inputs import read_input, create_local_dataframe
from millwright.sources.schemas import PUMP_MEASURES

_RESULT_SCHEMA = "term string, coefficient double, row_count bigint"
_MAX_ITERATIONS = 100
# Newton's method converges quadratically, so a step this small leaves an error near machine precision.
_STEP_TOLERANCE = 1e-6
_LOSS_TOLERANCE = 1e-10


def fit_ridge_logistic(
    df: DataFrame, features: Sequence[str], label_column: str, penalty: float = 0.005
) -> DataFrame:
    """Minimise mean log loss plus ``penalty`` times the squared weights of the standardised features.

    Returns a row per feature and one for the intercept, or no rows unless both classes are present. With so few
    features, Newton's method reaches the exact optimum in about six passes, whereas Spark's L-BFGS needs dozens
    to get close.
    """
    moment_exprs = [
        struct(avg(f), when(F.min(f) < F.max(f), stddev_samp(f))) for f in features
    ]
    row_count, positive_rate, *moments = df.agg(
        count("*"), avg(label_column), *moment_exprs
    ).first()
    if positive_rate in (None, 0, 1):
        return create_local_dataframe(df.sparkSession, [], _RESULT_SCHEMA)
    standardised = [
        (col(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, moments, strict=True)
    ]
    terms = [term.alias(f"x{n}") for n, term in enumerate([*standardised, lit(1.0)])]
    initial_weights = np.append(
        np.zeros(len(features)), np.log(positive_rate / (1 - positive_rate))
    )
    penalties = np.append(np.full(len(features), penalty), 0)
    weights = _minimise_loss(
        df.select(*terms, col(label_column).alias("y")), initial_weights, penalties
    )
    coefficient_rows = [
        (term, float(weight), row_count)
        for term, weight in zip([*features, "intercept"], weights, strict=True)
    ]
    return create_local_dataframe(df.sparkSession, coefficient_rows, _RESULT_SCHEMA)


def _minimise_loss(
    design_df: DataFrame, weights: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise the penalised loss with Newton's method, halving any step that increases it."""
    best_loss, step = np.inf, np.zeros_like(weights)
    for _ in range(_MAX_ITERATIONS):
        candidate_weights = weights + step
        loss, gradient, hessian = _compute_log_loss(design_df, candidate_weights)
        loss += penalties @ candidate_weights**2
        if loss > best_loss + _LOSS_TOLERANCE:
            step /= 2
            continue
        weights, best_loss = candidate_weights, loss
        step = -np.linalg.solve(
            hessian + np.diag(2 * penalties), gradient + 2 * penalties * weights
        )
        if np.abs(step).max() <= _STEP_TOLERANCE:
            return weights + step
    raise RuntimeError(
        f"The logistic regression has not converged after {_MAX_ITERATIONS} passes"
    )


def _compute_log_loss(
    design_df: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean log loss, its gradient and its Hessian in a single aggregation."""
    num_terms = len(weights)
    upper_indices = np.triu_indices(num_terms)
    margin_sql = " + ".join(
        f"x{n} * {float(weight)!r}D" for n, weight in enumerate(weights)
    )
    loss, gradient, hessian_entries = (
        design_df.selectExpr("*", f"{margin_sql} AS margin")
        .selectExpr("*", "1 / (1 + exp(-margin)) AS p")
        .selectExpr(
            "avg(greatest(margin, 0) - y * margin + log1p(exp(-abs(margin))))",
            f"array({', '.join(f'sum((p - y) * x{n}) / count(*)' for n in range(num_terms))})",
            f"array({', '.join(f'sum(p * (1 - p) * x{m} * x{n}) / count(*)' for m, n in zip(*upper_indices, strict=True))})",
        )
        .first()
    )
    hessian = np.zeros((num_terms, num_terms))
    hessian[upper_indices] = hessian.T[upper_indices] = hessian_entries
    return loss, np.array(gradient), hessian


def fit_pump_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of pump malfunction on the sensor readings and return its coefficients."""
    readings_df = read_input(spark, data_dir, "pump_readings")
    train_df = readings_df.select(
        *finite_columns(*PUMP_MEASURES), is_failing().cast("double").alias("label")
    ).dropna()
    return fit_ridge_logistic(train_df, PUMP_MEASURES, "label")
