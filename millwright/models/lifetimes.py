"""Weibull lifetime model for the truck component, fitted by maximum likelihood with right-censoring."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from millwright.feeds.trucks import get_latest_records, get_lifetimes
from millwright.operators.iteration import iterate_until_converged
from millwright.operators.keyed import join_lookup
from millwright.scratch import materialize
from millwright.sources.inputs import read_input

_MAX_ITERATIONS = 200
# Newton's method converges quadratically, so a step this small leaves an error near machine precision.
_STEP_TOLERANCE = 1e-6


def fit_weibull(lifetimes_df: DataFrame) -> DataFrame:
    """Estimate the Weibull shape, scale and B10 life per ``category`` from ``study_length`` and ``repaired``.

    B10 life is the age by which 10% of units fail. The scale is derived from the shape, which is the root of an
    increasing function. Each Newton step updates all categories in one aggregation. Fitting a category requires
    repairs at two or more distinct study lengths.
    """
    lifetimes_df = materialize(
        lifetimes_df.select(
            "category", "repaired", log("study_length").alias("log_age")
        ),
        "lifetimes",
    )
    estimates_df = iterate_until_converged(
        _compute_initial_estimates(lifetimes_df),
        lambda state_df: _newton_step(lifetimes_df, state_df),
        _MAX_ITERATIONS,
    )
    b10_life = col("scale") * F.pow(lit(-math.log(0.9)), 1 / col("shape"))
    return estimates_df.select(
        "category",
        "vehicle_count",
        "repair_count",
        col("shape").alias("weibull_shape"),
        col("scale").alias("weibull_scale"),
        b10_life.alias("b10_life"),
    )


def _compute_initial_estimates(lifetimes_df: DataFrame) -> DataFrame:
    """Build the initial solver state. Ages are relative to the category maximum so their powers cannot overflow."""
    log_repair_age = when(col("repaired"), col("log_age"))
    mean_at_repair = avg(log_repair_age) - F.max("log_age")
    shape_lower_bound = try_divide(lit(-1.0), mean_at_repair)
    uncensored_shape = try_divide(
        lit(math.pi / math.sqrt(6)), stddev_samp(log_repair_age)
    )
    can_fit = (F.min(log_repair_age) < F.max(log_repair_age)) & (mean_at_repair < 0)
    return lifetimes_df.groupBy("category").agg(
        count("*").alias("vehicle_count"),
        count_if("repaired").alias("repair_count"),
        F.max("log_age").alias("max_log_age"),
        mean_at_repair.alias("mean_at_repair"),
        when(can_fit, greatest(shape_lower_bound, uncensored_shape)).alias("shape"),
        shape_lower_bound.alias("low"),
        lit(math.inf).alias("high"),
        lit(None).cast("double").alias("scale"),
        (~coalesce(can_fit, lit(False))).alias("settled"),
    )


def _newton_step(lifetimes_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Apply one Newton step, falling back to the geometric midpoint if the step would leave the root bracket."""
    shape = col("shape")
    log_age_ratio = col("log_age") - col("max_log_age")
    weight = exp(shape * log_age_ratio)
    moments_df = (
        join_lookup(lifetimes_df, state_df, ["category"], "inner")
        .groupBy(*state_df.columns)
        .agg(
            F.sum(weight).alias("total_weight"),
            (F.sum(weight * log_age_ratio) / F.sum(weight)).alias("mean"),
            (F.sum(weight * log_age_ratio * log_age_ratio) / F.sum(weight)).alias(
                "mean_square"
            ),
        )
    )
    mean = col("mean")
    residual = mean - col("mean_at_repair") - 1 / shape
    step = -residual / (col("mean_square") - mean * mean + 1 / (shape * shape))
    low = when(residual < 0, shape).otherwise(col("low"))
    high = when(residual > 0, shape).otherwise(col("high"))
    converged = F.abs(step) <= _STEP_TOLERANCE * shape
    log_weight_per_repair = log(col("total_weight") / col("repair_count")) + step * mean
    return moments_df.withColumns(
        {
            "shape": when(
                converged | (shape + step).between(low, high), shape + step
            ).otherwise(sqrt(low * high)),
            "low": low,
            "high": high,
            "scale": when(
                converged,
                exp(col("max_log_age") + log_weight_per_repair / (shape + step)),
            ),
            "settled": converged,
        }
    ).select(*state_df.columns)


def fit_truck_weibull(
    spark: SparkSession, data_dir: str, spec: str = "spec_0"
) -> DataFrame:
    """Fit a lifetime distribution per truck category, to plan replacement intervals."""
    categories_df = get_latest_records(
        read_input(spark, data_dir, "truck_specs").select("line_no", "vehicle_id", spec)
    )
    lifetimes_df = get_lifetimes(read_input(spark, data_dir, "truck_repairs"))
    return fit_weibull(
        lifetimes_df.join(
            categories_df.withColumnRenamed(spec, "category").dropna(), "vehicle_id"
        )
    )
