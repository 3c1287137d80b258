"""Air compressor feed: logger readings sampled about every ten seconds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, trim, when

from millwright.feeds.feed import ACCEPTED, OUTSIDE_CALENDAR, Feed, failure_label
from millwright.functions.columns import is_true
from millwright.functions.numbers import finite, finite_columns, to_flag
from millwright.functions.times import (
    CALENDAR_END,
    CALENDAR_START,
    epoch_second,
    parse_timestamp,
    time_key,
)
from millwright.operators.slices import Slices
from millwright.sources.csv_records import CsvColumn
from millwright.warehouse.equipment import COMPRESSOR
from millwright.warehouse.schema import ANALOG_COLUMNS, DIGITAL_COLUMNS, FACT_COMPRESSOR

SAMPLING_SECONDS = 10
# Longer gaps are treated as logger downtime rather than jitter.
MAX_GAP_SECONDS = 60
BAD_TIME = "bad_time"

# Source CSV headers. The files also start with an unnamed index column. 'DV_eletric' is misspelled in the source.
CSV_COLUMNS = {
    "read_at": CsvColumn("timestamp", trim),
    "tp2": CsvColumn("TP2"),
    "tp3": CsvColumn("TP3"),
    "h1": CsvColumn("H1"),
    "dv_pressure": CsvColumn("DV_pressure"),
    "reservoirs": CsvColumn("Reservoirs"),
    "oil_temperature": CsvColumn("Oil_temperature"),
    "motor_current": CsvColumn("Motor_current"),
    "comp": CsvColumn("COMP"),
    "dv_electric": CsvColumn("DV_eletric"),
    "towers": CsvColumn("Towers"),
    "mpg": CsvColumn("MPG"),
    "lps": CsvColumn("LPS"),
    "pressure_switch": CsvColumn("Pressure_switch"),
    "oil_level": CsvColumn("Oil_level"),
    "caudal_impulses": CsvColumn("Caudal_impulses"),
}


def select_timestamped_rows(raw_readings: DataFrame, *signals: str) -> DataFrame:
    """Select the rows with a valid timestamp in the calendar range, keeping duplicates.

    The result has ``reading_no``, ``compressor_id``, ``second`` (epoch seconds) and the given signals, with NaN
    and infinities replaced by null.
    """
    valid_readings = raw_readings.where(
        _is_in_calendar_range() & parse_timestamp("read_at").isNotNull()
    )
    second = epoch_second(col("read_at").try_cast("timestamp_ntz"))
    return valid_readings.select(
        "reading_no", "compressor_id", second.alias("second"), *finite_columns(*signals)
    )


def get_distinct_readings(raw_readings: DataFrame, *signals: str) -> DataFrame:
    """Deduplicate the output of ``select_timestamped_rows``.

    Duplicates are exact copies, so each task deduplicates locally before the shuffle.
    """
    return select_timestamped_rows(raw_readings, *signals).distinct()


def slice_by_time(raw_readings: DataFrame, *signals: str) -> tuple[DataFrame, Slices]:
    """Return the timestamped rows and balanced slices per compressor, ordered by time and then ``reading_no``.

    Duplicates may remain. They are adjacent once sorted, so ``first_of_ties`` drops them at no extra cost.
    """
    readings = select_timestamped_rows(raw_readings, *signals)
    slices = Slices.of(
        readings,
        ["compressor_id"],
        ["second", "reading_no"],
        at_most=raw_readings.count(),
    )
    return slices.thin_out(readings), slices


def motor_state() -> Column:
    """Derive the motor state from its current: 0 if off, 1 if unloaded, 2 if under load, null if missing."""
    current = col("motor_current")
    return when(current < 1, 0).when(current < 5, 1).when(current >= 5, 2)


def label_status(is_failure: Column) -> Column:
    """Return 'failure' for a reported failure and 'unknown' otherwise, since readings are never confirmed healthy."""
    return when(is_failure, "failure").otherwise("unknown")


def leak_label() -> dict[str, Column]:
    """Derive the unified label columns from ``label_status``."""
    return failure_label(is_true(col("label_status") == "failure"), "Air_Leak")


def _is_in_calendar_range() -> Column:
    # Well-formed timestamps sort lexicographically, and comparing the raw strings allows Parquet predicate pushdown.
    return (col("read_at") >= CALENDAR_START.isoformat(" ")) & (
        col("read_at") < CALENDAR_END.isoformat(" ")
    )


def _validation_status() -> Column:
    is_unparseable = parse_timestamp("read_at").isNull()
    return (
        when(is_unparseable, BAD_TIME)
        .when(_is_in_calendar_range(), ACCEPTED)
        .otherwise(OUTSIDE_CALENDAR)
    )


def _fact_columns() -> dict[str, Column]:
    return {
        "time_key": time_key(col("read_at").try_cast("timestamp_ntz")),
        **{column: finite(signal) for signal, column in ANALOG_COLUMNS.items()},
        **{column: to_flag(signal) for signal, column in DIGITAL_COLUMNS.items()},
        "label_status": label_status(lit(False)),
    }


def _unified_columns() -> dict[str, Column]:
    return {
        "temperature_celsius": col("oil_temperature_celsius"),
        "pressure_bar": col("tp2_pressure_bar"),
        "current_amps": col("motor_current_amps"),
        **leak_label(),
    }


FEED = Feed(
    name="compressor_readings",
    kind=COMPRESSOR,
    fact=FACT_COMPRESSOR,
    order="reading_no",
    outcome=_validation_status,
    fact_columns=_fact_columns,
    csv_columns=CSV_COLUMNS,
    unified_columns=_unified_columns,
)
