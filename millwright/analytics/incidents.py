"""Analysis of compressor readings against the air leak incidents reported by crews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct

from millwright.feeds.compressors import (
    label_status,
    leak_label,
    get_distinct_readings,
    select_timestamped_rows,
)
from millwright.feeds.incidents import filter_valid_incidents, with_incident, with_phase
from millwright.functions.columns import alias_columns
from millwright.functions.times import from_epoch_second, seconds_between
from millwright.operators.intervals import assign_period_numbers
from millwright.operators.slices import Slices, first_after, max_before
from millwright.operators.statistics import compute_deviation_scores
from millwright.operators.unions import union_by_name
from millwright.sources.inputs import read_input, read_inputs
from millwright.sources.schemas import COMPRESSOR_ANALOG


def label_readings(raw_readings: DataFrame, incidents: DataFrame) -> DataFrame:
    """Label each reading from the incident reports and attach the lowest incident id whose interval contains it."""
    return (
        with_incident(get_distinct_readings(raw_readings), incidents)
        .withColumn("label_status", label_status(col("incident_id").isNotNull()))
        .select(
            "reading_no",
            "compressor_id",
            from_epoch_second("second").alias("read_time"),
            "label_status",
            *alias_columns(leak_label()),
            "incident_id",
        )
    )


def compute_downtime_periods(incidents: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent incident intervals into downtime periods per compressor."""
    grouped = filter_valid_incidents(incidents).groupBy(
        "compressor_id", "started_at", "incident_id"
    )
    longest_intervals = grouped.agg(F.max("ended_at").alias("ended_at"))
    return (
        assign_period_numbers(
            longest_intervals,
            ["compressor_id"],
            "started_at",
            "ended_at",
            tie_break=["incident_id"],
        )
        .groupBy("compressor_id", "period_no")
        .agg(
            F.min("started_at").alias("period_start"),
            F.max("ended_at").alias("period_end"),
            seconds_between(F.min("started_at"), F.max("ended_at")).alias(
                "duration_seconds"
            ),
            count_distinct("incident_id").alias("incident_count"),
        )
        .drop("period_no")
    )


def compute_incident_proximity(
    raw_readings: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Return each reading with its compressor's next incident, the time until it, and the time since the last ended.

    Readings and incident start and end events are unioned into one timeline to avoid a range join.
    """
    valid_incidents = filter_valid_incidents(incidents)
    start_events = valid_incidents.groupBy(
        "compressor_id", col("started_at").alias("time")
    ).agg(
        struct(col("started_at"), F.min("incident_id").alias("incident_id")).alias(
            "start"
        )
    )
    end_events = valid_incidents.select(
        "compressor_id", col("ended_at").alias("time"), "ended_at"
    ).distinct()
    timeline = union_by_name(
        [
            select_timestamped_rows(raw_readings).withColumn(
                "time", from_epoch_second("second")
            ),
            start_events,
            end_events,
        ]
    )

    # Start and end events have a null reading number, so they sort before readings with the same timestamp.
    event_count = raw_readings.count() + 2 * incidents.count()
    slices = Slices.of(
        timeline, ["compressor_id"], ["time", "reading_no"], at_most=event_count
    )
    scanned = slices.scan(
        slices.thin_out(timeline),
        next_start=first_after("start"),
        last_end=max_before("ended_at"),
    )
    return (
        slices.first_of_ties(scanned)
        .where(col("reading_no").isNotNull())
        .select(
            "reading_no",
            "compressor_id",
            col("next_start.incident_id").alias("next_incident_id"),
            seconds_between("time", "next_start.started_at").alias("seconds_to_next"),
            seconds_between("last_end", "time").alias("seconds_since_last"),
        )
    )


def compute_precursor_deviations(
    raw_readings: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Measure how far each analog sensor's mean deviates from its baseline shortly before and during incidents."""
    readings_with_phase = with_phase(
        get_distinct_readings(raw_readings, *COMPRESSOR_ANALOG), incidents
    )
    return compute_deviation_scores(
        readings_with_phase, COMPRESSOR_ANALOG, ["before", "during"]
    ).drop("normal_count")


def label_from_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive labels for the unlabelled compressor readings from the incident reports."""
    return label_readings(
        *read_inputs(spark, data_dir, "compressor_readings", "compressor_incidents")
    )


def merge_incident_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping incident reports into distinct downtime periods."""
    return compute_downtime_periods(read_input(spark, data_dir, "compressor_incidents"))


def time_to_next_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time until the next incident and since the last one for each compressor reading."""
    return compute_incident_proximity(
        *read_inputs(spark, data_dir, "compressor_readings", "compressor_incidents")
    )


def incident_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which compressor sensors deviate from their operating mean in the ten minutes before and during incidents."""
    return compute_precursor_deviations(
        *read_inputs(spark, data_dir, "compressor_readings", "compressor_incidents")
    )
