"""Air leak incident reports, which crews file retrospectively and revise later."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, timestamp_add

from millwright.functions.columns import name_at
from millwright.functions.times import (
    CALENDAR_END,
    CALENDAR_START,
    ceil_epoch_second,
    timestamp_ntz_literal,
)
from millwright.operators.intervals import join_min_covering_span

# Length of the early-warning window before an incident.
WARNING_SECONDS = 600
_PHASES = ("during", "before", "normal")


def filter_valid_incidents(reports: DataFrame) -> DataFrame:
    """Keep all report versions that have a compressor ID and start before they end."""
    return reports.where(
        col("compressor_id").isNotNull() & (col("started_at") < col("ended_at"))
    )


def get_incident_spans(reports: DataFrame) -> DataFrame:
    """Return valid incidents with their start and end in epoch seconds, clipped to the calendar range."""
    return filter_valid_incidents(reports).withColumns(
        _span_columns(col("started_at"), col("ended_at"))
    )


def with_incident(readings: DataFrame, reports: DataFrame) -> DataFrame:
    """Add the lowest ``incident_id`` whose span contains each reading's ``second``, or null if there is none."""
    return join_min_covering_span(
        readings,
        get_incident_spans(reports),
        ["compressor_id"],
        col("second"),
        "incident_id",
    )


def with_phase(
    readings: DataFrame, reports: DataFrame, warning_seconds: int = WARNING_SECONDS
) -> DataFrame:
    """Add each reading's ``phase``: 'during' an incident, else 'before' if in a warning window, else 'normal'."""
    start = col("started_at")
    warning_start = timestamp_add("SECOND", lit(-warning_seconds), start)
    incident_spans = get_incident_spans(reports).withColumn(
        "phase", lit(_PHASES.index("during"))
    )
    warning_spans = filter_valid_incidents(reports).withColumns(
        {**_span_columns(warning_start, start), "phase": lit(_PHASES.index("before"))}
    )
    joined = join_min_covering_span(
        readings,
        incident_spans.unionByName(warning_spans),
        ["compressor_id"],
        col("second"),
        "phase",
    )
    return joined.withColumn(
        "phase", name_at(_PHASES, coalesce("phase", lit(_PHASES.index("normal"))))
    )


def _span_columns(start: Column, end: Column) -> dict[str, Column]:
    # Clip to the calendar range, which contains all readings, so a mistyped year cannot create a huge span.
    return {
        "start_second": ceil_epoch_second(
            greatest(start, timestamp_ntz_literal(CALENDAR_START))
        ),
        "end_second": ceil_epoch_second(
            least(end, timestamp_ntz_literal(CALENDAR_END))
        ),
    }
