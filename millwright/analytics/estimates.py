"""Sketch-based estimates over the unified readings, computed in a single pass with bounded memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    format_string,
    get,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from millwright.feeds.history import has_known_source
from millwright.functions.columns import name_at
from millwright.functions.numbers import integer_divide
from millwright.functions.times import calendar_hour
from millwright.operators.statistics import unpivot_finite_values
from millwright.scratch import materialize
from millwright.sources.inputs import read_input
from millwright.sources.schemas import UNIFIED_FEATURES

PERCENTILES = (1, 25, 50, 75, 99)

# Log2 of a sketch's nominal entries: 128 KB, exact up to 2**14 distinct values, and 0.8% standard error beyond.
_SKETCH_SIZE = 14
_MERGE_GROUPS = 8


def estimate_sensor_quantiles(
    history: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 5000
) -> DataFrame:
    """Estimate percentiles per source and feature as observed values with relative rank error <= ``1 / accuracy``."""
    known_source_df = history.where(has_known_source())
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        unpivot_finite_values(known_source_df, ["source_system"], UNIFIED_FEATURES)
        .groupBy("source_system", "sensor_no")
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
        .select("*", posexplode("estimates").alias("position", "estimate"))
        .select(
            "source_system",
            name_at(UNIFIED_FEATURES, "sensor_no").alias("feature"),
            get(lit(list(percentiles)), col("position")).alias("percentile"),
            "value_count",
            "estimate",
        )
    )


def build_monthly_sketches(history: DataFrame) -> DataFrame:
    """Compute the row count and theta sketches of distinct equipment and equipment-hours per calendar month.

    A theta sketch depends only on the set of values, so duplicates and row order do not affect the estimates.
    Partial sketches are merged in two stages so that no single task receives them all.
    """
    valid_df = history.where(
        col("equipment_key").isNotNull() & calendar_hour("time_key").isNotNull()
    )
    return (
        valid_df.groupBy(
            integer_divide("time_key", 10_000).alias("month_key"),
            pmod("equipment_key", lit(_MERGE_GROUPS)),
        )
        .agg(
            count("*").alias("row_count"),
            theta_sketch_agg("equipment_key", _SKETCH_SIZE).alias("equipment"),
            theta_sketch_agg(xxhash64("equipment_key", "time_key"), _SKETCH_SIZE).alias(
                "equipment_hours"
            ),
        )
        .groupBy("month_key")
        .agg(
            F.sum("row_count").alias("row_count"),
            *[
                theta_union_agg(sketch, _SKETCH_SIZE).alias(sketch)
                for sketch in ("equipment", "equipment_hours")
            ],
        )
    )


def estimate_activity_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into distinct-count estimates for each month, each year and 'all'."""
    year = integer_divide("month_key", 100)
    month = col("month_key") % 100
    periods = array(
        format_string("%d-%02d", year, month), year.cast("string"), lit("all")
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(sketch, _SKETCH_SIZE)).alias(
            f"{sketch}_estimate"
        )
        for sketch in ("equipment", "equipment_hours")
    ]
    by_period = monthly_sketches.withColumn("period", explode(periods)).groupBy(
        "period"
    )
    return by_period.agg(F.sum("row_count").alias("row_count"), *estimates)


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the operating range of every unified feature per source, for setting alarm thresholds."""
    return estimate_sensor_quantiles(read_input(spark, data_dir, "sensor_history"))


def approx_active_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active equipment and observed equipment-hours per period from materialized monthly sketches."""
    monthly_sketches = materialize(
        build_monthly_sketches(read_input(spark, data_dir, "sensor_history")),
        "monthly-activity",
    )
    return estimate_activity_by_period(monthly_sketches)
