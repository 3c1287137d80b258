"""Detect logging gaps and stuck sensors in compressor readings."""

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from millwright.feeds.compressors import (
    MAX_GAP_SECONDS,
    SAMPLING_SECONDS,
    slice_by_time,
    select_timestamped_rows,
)
from millwright.functions.columns import name_at
from millwright.functions.numbers import integer_divide
from millwright.functions.times import from_epoch_second
from millwright.operators.runs import find_runs
from millwright.operators.slices import Slices, max_before
from millwright.sources.inputs import read_input
from millwright.sources.schemas import COMPRESSOR_ANALOG


def find_logger_gaps(
    raw_df: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Find gaps longer than ``max_gap_seconds`` between consecutive readings of each compressor.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's min and max times are shuffled.
    """
    timestamps_df = select_timestamped_rows(raw_df)
    buckets_df = timestamps_df.groupBy(
        "compressor_id", integer_divide("second", max_gap_seconds).alias("block")
    ).agg(F.min("second").alias("second"), F.max("second").alias("last_second"))
    slices = Slices.of(
        timestamps_df, ["compressor_id"], ["second"], at_most=raw_df.count()
    )
    gap_seconds = col("second") - col("previous_second")
    return (
        slices.scan(buckets_df, previous_second=max_before("last_second"))
        .where(gap_seconds > max_gap_seconds)
        .select(
            "compressor_id",
            from_epoch_second("previous_second").alias("gap_start"),
            from_epoch_second("second").alias("gap_end"),
            gap_seconds.alias("gap_seconds"),
            (integer_divide(gap_seconds, SAMPLING_SECONDS) - 1).alias("missed_samples"),
        )
    )


def find_stuck_runs(raw_df: DataFrame, min_readings: int = 18) -> DataFrame:
    """Find runs of consecutive identical values for each analog sensor. Missing values do not end a run."""
    readings_df, slices = slice_by_time(raw_df, *COMPRESSOR_ANALOG)
    runs_df = find_runs(
        slices.first_of_ties(readings_df),
        slices,
        COMPRESSOR_ANALOG,
        operator.eq,
        min_length=min_readings,
    )
    return runs_df.select(
        "compressor_id",
        name_at(COMPRESSOR_ANALOG, "track_no").alias("sensor"),
        col("first.reading_no").alias("first_reading_no"),
        from_epoch_second("first.second").alias("started_at"),
        from_epoch_second("last.second").alias("ended_at"),
        col("length").alias("reading_count"),
        col("first.value").alias("stuck_value"),
    )


def compressor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps of more than one minute in each compressor's readings."""
    return find_logger_gaps(read_input(spark, data_dir, "compressor_readings"))


def compressor_stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report analog sensors stuck at a constant value for at least three minutes' worth of readings."""
    return find_stuck_runs(read_input(spark, data_dir, "compressor_readings"))
