"""Condition indicators derived from compressor time series."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    element_at,
    get,
    lag,
    lit,
    posexplode,
    rank,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from millwright.feeds.compressors import (
    MAX_GAP_SECONDS,
    SAMPLING_SECONDS,
    slice_by_time,
    get_distinct_readings,
    select_timestamped_rows,
)
from millwright.functions.numbers import integer_divide
from millwright.functions.times import from_epoch_second, shift_of, time_key
from millwright.operators.keyed import join_lookup
from millwright.operators.runs import find_runs
from millwright.operators.slices import max_before
from millwright.operators.timeseries import (
    SPAN_COLUMNS,
    find_skewed_keys,
    forward_fill_on_grid,
    repartition_by_span,
    aggregate_trailing_window,
)
from millwright.scratch import materialize
from millwright.sources.inputs import read_input

# A cell covers one compressor, one second and 2**_CELL_BITS reading numbers, so even a stuck clock's second is split.
_CELL_BITS = 16
# Skew threshold in rows per compressor and time span; about two rows per second with ten-minute windows.
_MAX_SPAN_ROWS = 20_000
_AVERAGED_SIGNALS = ("oil_temperature", "motor_current")


def compute_hourly_rollup(raw_readings: DataFrame) -> DataFrame:
    """Aggregate pressure, temperature, duty cycle and low-pressure counts per compressor and hour."""
    hour = from_epoch_second(col("hour_no") * 3600)
    return (
        get_distinct_readings(
            raw_readings,
            "tp3",
            "oil_temperature",
            "motor_current",
            "dv_electric",
            "lps",
        )
        .withColumn("hour_no", integer_divide("second", 3600))
        .groupBy("compressor_id", "hour_no")
        .agg(
            time_key(hour).alias("time_key"),
            shift_of(F.hour(hour)).alias("shift"),
            count("*").alias("reading_count"),
            F.min("tp3").alias("min_tp3"),
            avg("tp3").alias("mean_tp3"),
            avg("oil_temperature").alias("mean_oil_temperature"),
            F.max("oil_temperature").alias("max_oil_temperature"),
            avg("motor_current").alias("mean_motor_current"),
            avg((col("dv_electric") != 0).cast("int")).alias("load_share"),
            count_if(col("lps") != 0).alias("low_pressure_readings"),
        )
        .drop("hour_no")
    )


def compute_rolling_stats(
    raw_readings: DataFrame, window_seconds: int = 600
) -> DataFrame:
    """Compute each reading's trailing-window statistics and change from the previous reading, per compressor.

    Readings are shuffled once, by time span. If a stuck clock or heavy duplication would skew a span's task, that
    compressor's readings stay distributed and the windows run over pre-aggregated summaries instead.
    """
    key_cols = ["compressor_id"]
    readings = select_timestamped_rows(raw_readings, "tp3", *_AVERAGED_SIGNALS).where(
        col("compressor_id").isNotNull()
    )
    skewed_keys = materialize(
        find_skewed_keys(readings, key_cols, "second", window_seconds, _MAX_SPAN_ROWS),
        "crowded-compressors",
    )
    if skewed_keys.isEmpty():
        window_stats = _aggregate_windows_by_reading(readings, window_seconds)
    else:
        non_skewed, skewed = (
            join_lookup(readings, skewed_keys, key_cols, how)
            for how in ("left_anti", "left_semi")
        )
        window_stats = _aggregate_windows_by_reading(
            non_skewed, window_seconds
        ).unionByName(_aggregate_windows_by_cell(skewed, window_seconds))
    return window_stats.select(
        "reading_no",
        "compressor_id",
        "window_count",
        *[
            try_divide(f"sum_{name}", f"count_{name}").alias(f"mean_{name}")
            for name in _AVERAGED_SIGNALS
        ],
        "min_tp3",
        "max_tp3",
        (col("tp3") - col("tp3_before")).alias("tp3_change"),
    )


def _aggregate_windows_by_reading(readings: DataFrame, length: int) -> DataFrame:
    """Compute trailing-window aggregates for each distinct reading. Deduplication reuses the window sort."""
    cell_cols = ["second", "part"]
    reading_cols = ["reading_no", "tp3", *_AVERAGED_SIGNALS]
    cell_window = Window.partitionBy(
        "compressor_id", *SPAN_COLUMNS, *cell_cols
    ).orderBy(*reading_cols)
    unbounded_window = cell_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Sum per cell first so that floating-point rounding of the means matches on the skewed and non-skewed paths.
    cell_sums = {
        f"sum_{name}": when(
            row_number().over(cell_window) == 1, F.sum(name).over(unbounded_window)
        )
        for name in _AVERAGED_SIGNALS
    }
    deduplicated = (
        repartition_by_span(readings, ["compressor_id"], "second", length)
        .withColumn("part", _reading_bucket())
        .withColumn(
            "is_copy", row_number().over(cell_window) > rank().over(cell_window)
        )
        .where(~col("is_copy"))
        .withColumns(cell_sums)
    )
    tp3 = col("tp3")
    measures = {
        "tp3_before": (lag, tp3),
        "window_count": (F.sum, lit(1)),
        "min_tp3": (F.min, tp3),
        "max_tp3": (F.max, tp3),
    }
    for name in _AVERAGED_SIGNALS:
        measures[f"sum_{name}"] = F.sum, col(f"sum_{name}")
        measures[f"count_{name}"] = F.sum, col(name).isNotNull().cast("int")
    window_stats = aggregate_trailing_window(
        deduplicated, ["compressor_id"], [*cell_cols, *reading_cols], length, measures
    )
    return window_stats.select("reading_no", "compressor_id", "tp3", *measures)


def _aggregate_windows_by_cell(readings: DataFrame, length: int) -> DataFrame:
    """Like ``_aggregate_windows_by_reading``, but pre-aggregate one-second cells and join the results back."""
    cell_keys = ["compressor_id", "second", "part"]
    # Non-nullable join keys avoid an inferred null filter on one side, so both sides reuse the scan and the shuffle.
    cells = (
        readings.withColumns(
            {"second": coalesce("second", lit(0)), "part": _reading_bucket()}
        )
        .groupBy(*cell_keys)
        .agg(
            sort_array(
                collect_set(struct("reading_no", "tp3", *_AVERAGED_SIGNALS))
            ).alias("readings")
        )
    )
    tp3 = col("readings.tp3")
    measures = {
        "tp3_before": (lag, element_at(tp3, -1)),
        "window_count": (F.sum, size("readings")),
        "min_tp3": (F.min, array_min(tp3)),
        "max_tp3": (F.max, array_max(tp3)),
    }
    for name in _AVERAGED_SIGNALS:
        values = array_compact(f"readings.{name}")
        measures[f"sum_{name}"] = F.sum, aggregate(
            values, lit(0.0), lambda acc, x: acc + x
        )
        measures[f"count_{name}"] = F.sum, size(values)
    summaries = cells.select(
        *cell_keys, *[expr.alias(name) for name, (_, expr) in measures.items()]
    )
    summary_measures = {
        name: (window_func, col(name)) for name, (window_func, _) in measures.items()
    }
    window_stats = aggregate_trailing_window(
        summaries, cell_keys[:1], cell_keys[1:], length, summary_measures
    )
    prev_tp3 = when(
        col("place") > 0, get("readings", col("place") - 1)["tp3"]
    ).otherwise(col("tp3_before"))
    return (
        cells.join(window_stats, cell_keys)
        .select(
            "compressor_id",
            *measures,
            "readings",
            posexplode("readings").alias("place", "reading"),
        )
        .withColumn("tp3_before", prev_tp3)
        .select("reading.reading_no", "compressor_id", "reading.tp3", *measures)
    )


def _reading_bucket() -> Column:
    return coalesce(shiftright("reading_no", _CELL_BITS), lit(0))


def detect_load_cycles(raw_readings: DataFrame) -> DataFrame:
    """Return one row per contiguous run of readings under load, with its pressure gain and preceding idle time."""
    readings, slices = slice_by_time(raw_readings, "dv_electric", "tp3")
    is_loaded = col("dv_electric") != 0
    last_loaded = max_before(when(is_loaded, col("second")))
    with_last_loaded = slices.scan(
        readings.dropna(subset="dv_electric"), last_loaded=last_loaded
    )
    states = slices.first_of_ties(with_last_loaded).withColumn(
        "state", struct(is_loaded.alias("loaded"), "second")
    )

    def is_same_run(prev: Column, curr: Column) -> Column:
        return (prev["loaded"] == curr["loaded"]) & (
            curr["second"] - prev["second"] <= MAX_GAP_SECONDS
        )

    return (
        find_runs(states, slices, ["state"], is_same_run, carry=["tp3", "last_loaded"])
        .where(col("first.value.loaded"))
        .select(
            "compressor_id",
            col("first.reading_no").alias("first_reading_no"),
            from_epoch_second("first.second").alias("started_at"),
            from_epoch_second("last.second").alias("ended_at"),
            col("length").alias("reading_count"),
            (col("last.tp3") - col("first.tp3")).alias("pressure_gain"),
            (col("first.second") - col("first.last_loaded")).alias("rest_seconds"),
        )
    )


def resample_readings(
    raw_readings: DataFrame,
    step: int = SAMPLING_SECONDS,
    max_age: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Forward-fill each compressor's readings onto a ``step``-second grid until they are ``max_age`` seconds old."""
    signals = ("tp2", "tp3", "oil_temperature", "motor_current")
    return forward_fill_on_grid(
        select_timestamped_rows(raw_readings, *signals),
        ["compressor_id"],
        "second",
        "reading_no",
        step,
        max_age,
    ).select(
        "compressor_id",
        from_epoch_second("grid_second").alias("grid_time"),
        "reading_no",
        (col("grid_second") - col("second")).cast("int").alias("age_seconds"),
        *signals,
    )


def compressor_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the compressor readings to the warehouse's hourly grain."""
    return compute_hourly_rollup(read_input(spark, data_dir, "compressor_readings"))


def compressor_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing ten-minute condition indicators for each compressor reading."""
    return compute_rolling_stats(read_input(spark, data_dir, "compressor_readings"))


def compressor_load_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each compressor's load cycles. Long cycles and short idle periods suggest air leaks."""
    return detect_load_cycles(read_input(spark, data_dir, "compressor_readings"))


def compressor_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the irregular compressor readings to a ten-second grid, filling only gaps of under a minute."""
    return resample_readings(read_input(spark, data_dir, "compressor_readings"))
