"""Failure and anomaly analysis of pump sensor readings."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from millwright.feeds.pumps import CLOCK_STEP, is_failing, is_valid_reading
from millwright.functions.columns import name_at
from millwright.functions.numbers import finite, finite_columns
from millwright.functions.times import synthetic_timestamp
from millwright.operators.keyed import join_lookup
from millwright.operators.slices import Slices, last_before, assign_row_numbers
from millwright.operators.statistics import (
    compute_exact_median,
    unpivot_finite_values,
    rank_by_deviation,
)
from millwright.scratch import materialize
from millwright.sources.inputs import read_input, create_local_dataframe
from millwright.sources.schemas import PUMP_MEASURES

# Operating hours are excluded: they increase monotonically, so they have no baseline.
CONDITION_SENSORS = ("temperature", "vibration", "pressure", "flow_rate", "rpm")

# Scales a median absolute deviation to the standard deviation of a normal distribution (Iglewicz and Hoaglin).
_MAD_PER_STDDEV = 0.6745


def detect_failure_episodes(readings: DataFrame) -> DataFrame:
    """Return one row per run of a pump's consecutive failing readings, with peak values and a ``recovered`` flag.

    Rows are grouped by the previous healthy reading, which is the same for an episode's failing readings and
    the healthy reading that ends it.
    """
    row_count = readings.count()
    failing = is_failing()
    slices = Slices.of(
        readings.where(is_valid_reading()), ["pump_id"], ["line_no"], at_most=row_count
    )
    valid_readings = assign_row_numbers(
        readings, ["line_no"], "position", first=0, at_most=row_count
    ).where(is_valid_reading())

    def when_failing(value: Column) -> Column:
        return when(failing, value)

    return (
        slices.scan(
            valid_readings, last_healthy=last_before(when(~failing, col("line_no")))
        )
        .groupBy("pump_id", "last_healthy")
        .agg(
            F.min(when_failing(col("line_no"))).alias("first_line_no"),
            synthetic_timestamp(F.min(when_failing(col("position"))), CLOCK_STEP).alias(
                "started_at"
            ),
            synthetic_timestamp(F.max(when_failing(col("position"))), CLOCK_STEP).alias(
                "ended_at"
            ),
            count_if(failing).alias("reading_count"),
            F.max(when_failing(finite("vibration"))).alias("max_vibration"),
            F.max(when_failing(finite("temperature"))).alias("max_temperature"),
            bool_or(~failing).alias("recovered"),
        )
        .where(col("reading_count") > 0)
        .drop("last_healthy")
    )


def compute_sensor_correlations(readings: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the measures and maintenance flag, over rows where both are finite."""
    variables = readings.select(
        *finite_columns(*PUMP_MEASURES),
        is_failing().cast("double").alias("maintenance_flag"),
    )
    pairs = list(combinations(sorted(variables.columns), 2))
    pair_values = expr(
        f"array({', '.join(f'struct({a} AS a, {b} AS b)' for a, b in pairs)})"
    )
    a, b = col("pair.a"), col("pair.b")
    both_have_variance = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    # Spark's built-in corr raises an error for a constant column.
    pearson = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    pair_stats = (
        variables.select(posexplode(pair_values).alias("pair_no", "pair"))
        .where(a.isNotNull() & b.isNotNull())
        .groupBy("pair_no")
        .agg(
            count("*").alias("pair_count"),
            when(both_have_variance, pearson).alias("correlation"),
        )
    )
    indexed_pairs = [(index, *pair) for index, pair in enumerate(pairs)]
    pair_names = create_local_dataframe(
        readings.sparkSession,
        indexed_pairs,
        "pair_no int, variable_a string, variable_b string",
    )
    return (
        pair_names.join(pair_stats, "pair_no", "left")
        .fillna({"pair_count": 0})
        .drop("pair_no")
    )


def detect_mad_outliers(readings: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return the values whose absolute modified z-score, per pump and sensor, exceeds ``threshold``."""
    series_keys = ["pump_id", "sensor_no"]
    sensor_values = unpivot_finite_values(
        readings.where(col("pump_id").isNotNull()),
        ["line_no", "pump_id"],
        CONDITION_SENSORS,
    )
    histogram = materialize(
        sensor_values.groupBy(*series_keys, "value").count(), "histograms"
    )
    value_count = histogram.count()
    medians = materialize(
        compute_exact_median(
            histogram, series_keys, "value", "median_value", value_count
        ),
        "medians",
    )
    deviation = col("value") - col("median_value")
    abs_deviations = join_lookup(histogram, medians, series_keys).withColumn(
        "distance", F.abs(deviation)
    )
    mads = compute_exact_median(
        abs_deviations, series_keys, "distance", "mad", value_count
    ).where(col("mad") > 0)
    baselines = materialize(medians.join(mads, series_keys), "levels")
    return (
        join_lookup(sensor_values, baselines, series_keys, "inner")
        .select(
            "line_no",
            name_at(CONDITION_SENSORS, "sensor_no").alias("sensor"),
            "pump_id",
            col("value").alias("sensor_value"),
            "median_value",
            "mad",
            try_divide(_MAD_PER_STDDEV * deviation, "mad").alias("robust_score"),
        )
        .where(F.abs("robust_score") > threshold)
    )


def rank_sensor_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the pump sensors by how far they deviate from their operating mean during failures."""
    readings = read_input(spark, data_dir, "pump_readings").withColumn(
        "is_failing", is_failing()
    )
    return rank_by_deviation(readings, PUMP_MEASURES, "is_failing")


def pump_failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failing pump readings into episodes with their length and peak values."""
    return detect_failure_episodes(read_input(spark, data_dir, "pump_readings"))


def pump_sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redundant and predictive pump sensors by their correlations."""
    return compute_sensor_correlations(read_input(spark, data_dir, "pump_readings"))


def pump_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers per pump using the median absolute deviation, which is robust to spikes."""
    return detect_mad_outliers(read_input(spark, data_dir, "pump_readings"))
