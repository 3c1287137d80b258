"""Data quality checks for truck labels and sensor values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    when,
)

from millwright.feeds.trucks import get_latest_records, with_legacy_outcomes
from millwright.functions.columns import name_at
from millwright.functions.numbers import finite, parse_decimal, to_flag
from millwright.operators.keyed import latest
from millwright.sources.inputs import read_input, read_inputs
from millwright.sources.schemas import TRUCK_SENSORS, TRUCK_TEXT_SENSOR


def validate_legacy_labels(
    readouts_df: DataFrame, labels_df: DataFrame, repairs_df: DataFrame
) -> DataFrame:
    """Compare the legacy failure label of each truck in the training split with its repair record."""
    train_df = readouts_df.where(
        (col("data_split") == "train") & col("vehicle_id").isNotNull()
    )
    vehicles_df = train_df.groupBy("vehicle_id").agg(count("*").alias("readout_count"))
    legacy_failed = col("has_failed")
    recorded_failed = to_flag("in_study_repair")
    verdict = (
        when(recorded_failed.isNull(), "unknown")
        .when(legacy_failed == recorded_failed, "agree")
        .when(legacy_failed, "false_failure")
        .otherwise("missed_failure")
    )
    return (
        with_legacy_outcomes(
            vehicles_df, latest(labels_df, ["vehicle_id", "data_split"], ["line_no"])
        )
        .join(get_latest_records(repairs_df), "vehicle_id", "left")
        .select(
            "vehicle_id",
            "readout_count",
            legacy_failed.alias("legacy_failed"),
            recorded_failed.alias("recorded_failed"),
            verdict.alias("verdict"),
        )
    )


def profile_sensors(readouts_df: DataFrame) -> DataFrame:
    """Count null, invalid and finite values per data split and sensor, with the min, max and mean of the finite values."""
    raw_text = col(TRUCK_TEXT_SENSOR)
    parsed_or_nan = when(
        raw_text.isNotNull(), coalesce(parse_decimal(raw_text), lit(float("nan")))
    )
    return (
        readouts_df.withColumn(TRUCK_TEXT_SENSOR, parsed_or_nan)
        .select(
            "data_split", posexplode(array(*TRUCK_SENSORS)).alias("sensor_no", "stored")
        )
        .withColumn("value", finite("stored"))
        .groupBy("data_split", "sensor_no")
        .agg(
            name_at(TRUCK_SENSORS, "sensor_no").alias("sensor"),
            (count("*") - count("stored")).alias("null_count"),
            (count("stored") - count("value")).alias("bad_count"),
            count("value").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
        )
        .drop("sensor_no")
    )


def truck_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which trucks in the training split are mislabelled by the legacy rule."""
    return validate_legacy_labels(
        *read_inputs(spark, data_dir, "truck_readouts", "truck_labels", "truck_repairs")
    )


def truck_sensor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all truck sensors per data split."""
    return profile_sensors(read_input(spark, data_dir, "truck_readouts"))
