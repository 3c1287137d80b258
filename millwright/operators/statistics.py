"""Statistics computed across multiple sensor columns."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    floor,
    greatest,
    lit,
    log,
    map_from_entries,
    posexplode,
    signum,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
)

from millwright.functions.columns import ColumnOrName
from millwright.functions.numbers import is_finite, integer_divide
from millwright.operators.slices import Slices, group_sum, sum_before
from millwright.sources.inputs import create_local_dataframe

_BINS_PER_LOG_UNIT = 1000


def unpivot_finite_values(
    df: DataFrame, id_cols: Sequence[ColumnOrName], sensors: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per finite value, with ``id_cols``, ``sensor_no`` (index in ``sensors``) and ``value``."""
    return df.select(
        *id_cols, posexplode(array(*sensors)).alias("sensor_no", "value")
    ).where(is_finite("value"))


def compute_exact_median(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    max_rows: int | None = None,
) -> DataFrame:
    """Compute the exact median per key from non-null values and their frequencies in ``count``.

    For an even total, the two middle values are averaged. Spark's built-in ``median`` holds all distinct values of
    a group in one task's memory, so this ranks them across slices instead. ``max_rows`` is a tight upper bound on
    the row count; passing it avoids a count.
    """
    slices = Slices.of(counts, keys, [value_col], max_rows)
    ranked = slices.scan(counts, below=sum_before("count"), total=group_sum("count"))
    below, total = col("below"), col("total")
    middle = ranked.where(
        (below <= integer_divide(total, 2))
        & (below + col("count") > integer_divide(total - 1, 2))
    )
    return middle.groupBy(*keys).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias(output_col)
    )


def compute_median_and_iqr(
    df: DataFrame, keys: Sequence[str], sensors: Sequence[str]
) -> DataFrame:
    """Estimate the outlier-robust ``median`` and interquartile range (``spread``) per key and ``sensor_no``.

    Values are counted in a bounded number of log-scale bins of width 0.001. Unlike a quantile sketch, this does
    not depend on row order or partitioning. ``resolution`` is the width of the median's bin: values within that
    distance are indistinguishable from the median, and it is the lower bound for ``spread``.
    """
    series = [*keys, "sensor_no"]
    value = col("value")
    log_bin = floor(log(F.abs(value)) * _BINS_PER_LOG_UNIT)
    values = unpivot_finite_values(df, keys, sensors)
    bins = values.groupBy(
        *series, signum(value).alias("sign"), log_bin.alias("bin")
    ).count()
    bin_value = coalesce(col("sign") * exp(col("bin") / _BINS_PER_LOG_UNIT), lit(0.0))
    window = Window.partitionBy(*series)
    cdf = bins.withColumn(
        "share",
        F.sum("count").over(window.orderBy(bin_value)) / F.sum("count").over(window),
    )
    q1, median, q3 = (
        F.min(when(col("share") >= quantile, bin_value))
        for quantile in (0.25, 0.5, 0.75)
    )
    resolution = F.abs(median) * math.expm1(1 / _BINS_PER_LOG_UNIT)
    iqr = greatest(q3 - q1, resolution)
    return cdf.groupBy(*series).agg(
        median.alias("median"), iqr.alias("spread"), resolution.alias("resolution")
    )


def compute_deviation_scores(
    df: DataFrame, sensors: Sequence[str], phases: Sequence[str]
) -> DataFrame:
    """Compute the absolute z-score of each sensor's mean in each phase, using the normal phase as the baseline.

    ``df`` must have a ``phase`` column holding 'normal' or one of ``phases``. The result always has one row per
    sensor and phase. Undefined statistics are null, as is the score of a sensor with a constant baseline.
    """
    moments = (
        unpivot_finite_values(df, ["phase"], sensors)
        .groupBy("sensor_no", "phase")
        .agg(
            struct(
                count("*").alias("count"),
                avg("value").alias("mean"),
                stddev_samp("value").alias("stddev"),
                (F.min("value") < F.max("value")).alias("varies"),
            ).alias("moments")
        )
        .groupBy("sensor_no")
        .agg(
            map_from_entries(collect_list(struct("phase", "moments"))).alias("by_phase")
        )
    )
    sensor_phases = [
        (sensor_no, sensor, phase)
        for sensor_no, sensor in enumerate(sensors)
        for phase in phases
    ]
    observed = try_element_at("by_phase", col("phase"))
    baseline = try_element_at("by_phase", lit("normal"))
    score = try_divide(F.abs(observed["mean"] - baseline["mean"]), baseline["stddev"])
    return (
        create_local_dataframe(
            df.sparkSession, sensor_phases, "sensor_no int, sensor string, phase string"
        )
        .join(moments, "sensor_no", "left")
        .select(
            "sensor",
            "phase",
            coalesce(observed["count"], lit(0)).alias("value_count"),
            observed["mean"].alias("phase_mean"),
            coalesce(baseline["count"], lit(0)).alias("normal_count"),
            baseline["mean"].alias("normal_mean"),
            when(baseline["varies"], baseline["stddev"])
            .when(baseline["count"] > 1, 0.0)
            .alias("normal_stddev"),
            when(baseline["varies"], score).alias("score"),
        )
    )


def rank_by_deviation(
    df: DataFrame, sensors: Sequence[str], failure_col: str
) -> DataFrame:
    """Rank sensors by deviation score on failing rows: descending, nulls last, ties broken by sensor name."""
    is_failing = col(failure_col)
    with_phase = df.where(is_failing.isNotNull()).withColumn(
        "phase", when(is_failing, "failing").otherwise("normal")
    )
    stats = struct(
        "sensor",
        "normal_count",
        col("value_count").alias("failing_count"),
        "normal_mean",
        col("phase_mean").alias("failing_mean"),
        "normal_stddev",
        "score",
    )
    sortable_entry = struct(
        col("score").isNull(), -col("score"), stats.alias("figures")
    )
    return (
        compute_deviation_scores(with_phase, sensors, ["failing"])
        .agg(sort_array(collect_list(sortable_entry)).alias("one_per_sensor"))
        .select(posexplode("one_per_sensor").alias("position", "entry"))
        .select("entry.figures.*", (col("position") + 1).alias("sensor_rank"))
    )
