"""Failure reports over the unified readings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    hour,
    lag,
    lit,
    log2,
    row_number,
    shiftleft,
    sort_array,
    struct,
    try_divide,
    when,
    year,
)

from millwright.feeds.history import has_known_source, has_label, is_failure
from millwright.functions.columns import is_true, name_at
from millwright.functions.numbers import integer_divide
from millwright.functions.times import calendar_hour, shift_of
from millwright.operators.slices import Slices, group_sum, sum_before
from millwright.operators.statistics import unpivot_finite_values
from millwright.sources.inputs import read_input, read_inputs, create_local_dataframe
from millwright.sources.schemas import UNIFIED_FEATURES
from millwright.warehouse.schema import DIM_FAILURE_TYPE, FAILURE_TYPES

_ENTROPY_TOLERANCE = 1e-9


def _filter_valid_history(history: DataFrame) -> DataFrame:
    """Keep labelled rows with a non-null equipment key and a valid calendar hour, added as ``hour``."""
    labelled = history.where(has_label() & col("equipment_key").isNotNull())
    return labelled.withColumn("hour", calendar_hour("time_key")).where(
        col("hour").isNotNull()
    )


def _entropy(failure_count: Column, row_count: Column) -> Column:
    probabilities = (failure_count / row_count, (row_count - failure_count) / row_count)
    return sum(when(p > 0, -p * log2(p)).otherwise(0.0) for p in probabilities)


def compute_information_gain(history: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the information gain on the label, in bits, per source and feature using exact quantile bins."""
    group_cols = ["source_system", "sensor_no"]
    labelled = history.where(has_known_source() & has_label())
    values = unpivot_finite_values(
        labelled, ["source_system", "label_binary"], UNIFIED_FEATURES
    )
    slices = Slices.of(
        values, group_cols, ["value"], at_most=history.count() * len(UNIFIED_FEATURES)
    )
    value_counts = values.groupBy(*group_cols, "value").agg(
        count("*").alias("rows"), F.sum("label_binary").alias("failures")
    )
    bin_counts = (
        slices.scan(value_counts, smaller=sum_before("rows"), total=group_sum("rows"))
        .groupBy(*group_cols, integer_divide(col("smaller") * num_bins, col("total")))
        .agg(F.sum("rows").alias("rows"), F.sum("failures").alias("failures"))
    )
    row_count = col("rows")
    gain = col("label_entropy") - col("remaining_entropy")
    return (
        bin_counts.groupBy(
            "source_system", name_at(UNIFIED_FEATURES, "sensor_no").alias("feature")
        )
        .agg(
            F.sum(row_count).alias("value_count"),
            _entropy(F.sum("failures"), F.sum(row_count)).alias("label_entropy"),
            (
                F.sum(row_count * _entropy(col("failures"), row_count))
                / F.sum(row_count)
            ).alias("remaining_entropy"),
        )
        .withColumn(
            "information_gain", when(gain < _ENTROPY_TOLERANCE, 0.0).otherwise(gain)
        )
    )


def compute_failure_rates(history: DataFrame, dim_equipment: DataFrame) -> DataFrame:
    """Roll up failure rates by equipment type, year and shift. Rolled-up columns are null in subtotal rows."""
    equipment_counts = (
        _filter_valid_history(history)
        .groupBy(
            "equipment_key",
            year("hour").alias("year"),
            shift_of(hour("hour")).alias("shift"),
        )
        .agg(count("*").alias("rows"), count_if(is_failure()).alias("failures"))
    )
    return (
        equipment_counts.join(
            dim_equipment.select("equipment_key", "equipment_type").dropna(),
            "equipment_key",
        )
        .rollup("equipment_type", "year", "shift")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("failures").alias("failure_count"),
            count_distinct("equipment_key").alias("equipment_count"),
        )
        .withColumn("failure_rate", col("failure_count") / col("row_count"))
    )


def summarize_failure_types(history: DataFrame, top_n: int = 3) -> DataFrame:
    """Return every failure type with its row count, equipment count and ``top_n`` units by row count."""
    codes = [code for _, code, *_ in FAILURE_TYPES]
    equipment_counts = (
        history.where(col("failure_type").isin(codes))
        .groupBy(col("failure_type").alias("failure_code"), "equipment_key")
        .agg(count("*").alias("rows"), count_if(is_failure()).alias("labelled"))
    )
    totals = equipment_counts.groupBy("failure_code").agg(
        F.sum("rows").alias("row_count"),
        F.sum("labelled").alias("labelled_rows"),
        count("equipment_key").alias("equipment_count"),
    )
    # Spark applies the rank limit in every task before the shuffle.
    rank = row_number().over(
        Window.partitionBy("failure_code").orderBy(desc("rows"), "equipment_key")
    )
    top_equipment = (
        equipment_counts.where(col("equipment_key").isNotNull())
        .withColumn("rank", rank)
        .where(col("rank") <= top_n)
        .groupBy("failure_code")
        .agg(
            sort_array(collect_list(struct("rank", "equipment_key")))[
                "equipment_key"
            ].alias("top_equipment")
        )
    )
    failure_types = create_local_dataframe(
        history.sparkSession, FAILURE_TYPES, DIM_FAILURE_TYPE.ddl
    )
    count_cols = ["row_count", "labelled_rows", "equipment_count"]
    return (
        failure_types.join(
            totals.join(top_equipment, "failure_code", "left"), "failure_code", "left"
        )
        .fillna(0, count_cols)
        .select(
            *failure_types.columns,
            *count_cols,
            coalesce("top_equipment", array()).alias("top_equipment")
        )
    )


def compute_reliability_metrics(history: DataFrame) -> DataFrame:
    """Compute observed and failing hours, outage count, MTBF, MTTR and availability per unit.

    Each day's hours are encoded as a bitmask, so a unit has at most 2,557 rows after the first aggregation.
    """
    hour_bit = call_function("shiftleft", lit(1), hour("hour"))
    daily_masks = (
        _filter_valid_history(history)
        .groupBy("equipment_key", col("hour").cast("date").alias("day"))
        .agg(
            bit_or(hour_bit).alias("observed"),
            bit_or(hour_bit * col("label_binary")).alias("failing"),
        )
    )
    day_window = Window.partitionBy("equipment_key").orderBy("day")
    is_consecutive_day = lag("day").over(day_window) == date_sub("day", 1)
    prev_day_ended_failing = is_true(
        is_consecutive_day & (bit_get(lag("failing").over(day_window), lit(23)) == 1)
    )
    prev_hour_failing_mask = shiftleft("failing", 1) + prev_day_ended_failing.cast(
        "int"
    )
    healthy_hours = col("observed_hours") - col("failing_hours")
    return (
        daily_masks.withColumn(
            "outage_starts",
            col("failing").bitwiseAND(bitwise_not(prev_hour_failing_mask)),
        )
        .groupBy("equipment_key")
        .agg(
            F.sum(bit_count("observed")).alias("observed_hours"),
            F.sum(bit_count("failing")).alias("failing_hours"),
            F.sum(bit_count("outage_starts")).alias("outages"),
        )
        .withColumns(
            {
                "mtbf_hours": try_divide(healthy_hours, "outages"),
                "mttr_hours": try_divide("failing_hours", "outages"),
                "availability": healthy_hours / col("observed_hours"),
            }
        )
    )


def sensor_information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each source's features by information gain on the failure label, for feature selection."""
    return compute_information_gain(read_input(spark, data_dir, "sensor_history"))


def failure_rate_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failure rates by equipment type, year and work shift, with subtotals."""
    return compute_failure_rates(
        *read_inputs(spark, data_dir, "sensor_history", "equipment_registry")
    )


def failure_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each failure type's occurrences and its three most affected units."""
    return summarize_failure_types(read_input(spark, data_dir, "sensor_history"))


def equipment_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean time between failures, mean time to recover and availability for each unit."""
    return compute_reliability_metrics(read_input(spark, data_dir, "sensor_history"))
