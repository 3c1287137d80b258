"""Truck feed: cumulative counter and histogram readouts, with repair records and failure labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from millwright.feeds.feed import ACCEPTED, MISSING_VALUE, Feed
from millwright.functions.bags import bag_key, pack_sensors
from millwright.functions.numbers import (
    finite,
    is_finite,
    nearest_int,
    parse_decimal,
    parse_whole,
    to_flag,
)
from millwright.operators.keyed import latest, join_lookup
from millwright.operators.slices import Slices
from millwright.sources.csv_records import CsvColumn
from millwright.sources.schemas import TRUCK_SENSORS, TRUCK_TEXT_SENSOR
from millwright.warehouse.equipment import TRUCK
from millwright.warehouse.schema import FACT_TRUCK

# Facts store only the first BAG_SIZE sensors unless a load requests more.
BAG_SIZE = 14
BAG_SENSORS = TRUCK_SENSORS[:BAG_SIZE]

READOUT_FILE_SUFFIX = "_operational_readouts.csv"
CSV_COLUMNS = {
    "vehicle_id": CsvColumn("vehicle_id", parse_whole),
    "time_step": CsvColumn("time_step"),
    **{name: CsvColumn(bag_key(name)) for name in TRUCK_SENSORS},
}


def has_readout_key() -> Column:
    """Return whether a readout has a non-null ``vehicle_id`` and a finite ``time_step``."""
    return col("vehicle_id").isNotNull() & is_finite("time_step")


def with_numeric_sensors(readouts: DataFrame) -> DataFrame:
    """Parse the one string-typed sensor column as numeric; unparseable values become null."""
    if (TRUCK_TEXT_SENSOR, "string") not in readouts.dtypes:
        return readouts
    return readouts.withColumn(TRUCK_TEXT_SENSOR, parse_decimal(TRUCK_TEXT_SENSOR))


def histogram_total(bins: Sequence[str]) -> Column:
    """Sum a histogram's bins, returning null unless all are finite and non-negative and the sum is positive."""
    sum_expr = " + ".join(bins)
    return expr(
        f"if(least({', '.join(bins)}) >= 0 AND {sum_expr} < double('inf'), nullif({sum_expr}, 0), null)"
    )


def deduplicate_readouts(readouts: DataFrame, *columns: Column) -> DataFrame:
    """Keep the latest row per truck and finite ``time_step``, with its ``line_no`` and the given columns."""
    valid_readouts = readouts.where(has_readout_key()).select(
        "vehicle_id", "time_step", "line_no", *columns
    )
    return latest(valid_readouts, ["vehicle_id", "time_step"], ["line_no"])


def slice_by_time_step(readouts: DataFrame) -> Slices:
    """Split each truck's readouts into balanced slices ordered by ``time_step``."""
    return Slices.of(
        readouts.where(has_readout_key()),
        ["vehicle_id"],
        ["time_step"],
        at_most=readouts.count(),
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str] = ("vehicle_id",)
) -> DataFrame:
    """Return the latest record per key by ``line_no``, ignoring rows with a null ``vehicle_id``."""
    return latest(df.where(col("vehicle_id").isNotNull()), keys, ["line_no"]).drop(
        "line_no"
    )


def get_lifetimes(repairs: DataFrame) -> DataFrame:
    """Return the observed ``study_length`` and ``repaired`` flag for each truck whose latest record is valid."""
    study_length = col("length_of_study_time_step")
    return (
        get_latest_records(repairs)
        .where(
            is_finite(study_length)
            & (study_length > 0)
            & col("in_study_repair").isNotNull()
        )
        .select(
            "vehicle_id",
            study_length.alias("study_length"),
            to_flag("in_study_repair").alias("repaired"),
        )
    )


def with_recorded_outcomes(
    readouts: DataFrame,
    repairs: DataFrame,
    labels: DataFrame,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Join training readouts to their repair records, and other readouts to the labels of their own split.

    Adds ``has_failed`` (null if unmatched) and the match's ``outcome_line_no``. Multiple matches fan out into
    multiple rows. ``extra_keys`` are additional join keys, such as the source folder.
    """
    join_keys = [*extra_keys, "vehicle_id"]
    train_outcomes = repairs.select(
        *join_keys,
        lit("train").alias("data_split"),
        *_outcome_columns("in_study_repair"),
    )
    holdout_outcomes = labels.where(col("data_split") != "train").select(
        *join_keys, "data_split", *_outcome_columns("class_label")
    )
    return join_lookup(
        readouts,
        train_outcomes.unionByName(holdout_outcomes),
        [*join_keys, "data_split"],
    )


def with_legacy_outcomes(
    readouts: DataFrame, labels: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Label training readouts using the legacy rule, for comparison with earlier loads.

    The legacy rule reads only the test labels. If there are none, no truck is marked as failed. Otherwise every
    truck without a test label of 0 is marked as failed, which incorrectly includes all trucks in the other splits.
    """
    test_labels = labels.where(col("data_split") == "test")
    join_keys = [*extra_keys, "vehicle_id"]
    joined = join_lookup(
        readouts,
        test_labels.select(*join_keys, *_outcome_columns("class_label")),
        join_keys,
    )
    if extra_keys:
        joined = join_lookup(
            joined,
            test_labels.select(*extra_keys, lit(True).alias("has_labels")).distinct(),
            extra_keys,
        )
    else:
        joined = joined.withColumn("has_labels", lit(not test_labels.isEmpty()))
    return joined.withColumn(
        "has_failed", coalesce("has_failed", "has_labels", lit(False))
    )


def _outcome_columns(flag_column: str) -> list[Column]:
    return [
        col("line_no").alias("outcome_line_no"),
        to_flag(flag_column).alias("has_failed"),
    ]


def _validation_status() -> Column:
    is_incomplete = col("vehicle_id").isNull() | finite("time_step").isNull()
    return (
        when(is_incomplete, MISSING_VALUE)
        .when(nearest_int("time_step").isNull(), "out_of_range")
        .otherwise(ACCEPTED)
    )


def fact_columns(sensors: Sequence[str] = BAG_SENSORS) -> dict[str, Column]:
    """Build the fact columns: ``time_step`` rounded to an integer and a map of the given sensors."""
    return {
        "time_step": nearest_int("time_step"),
        "sensor_readings": pack_sensors(sensors),
    }


FEED = Feed(
    name="truck_readouts",
    kind=TRUCK,
    fact=FACT_TRUCK,
    order="line_no",
    outcome=_validation_status,
    fact_columns=fact_columns,
    csv_columns=CSV_COLUMNS,
)
