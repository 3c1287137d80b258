"""Interleaved readings from many pumps. The feed has no timestamps, so rows are assumed to be one minute apart."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from millwright.feeds.feed import ACCEPTED, MISSING_VALUE, Feed, failure_label
from millwright.functions.numbers import finite, parse_whole, to_flag
from millwright.sources.csv_records import CsvColumn
from millwright.sources.schemas import PUMP_MEASURES
from millwright.warehouse.equipment import PUMP
from millwright.warehouse.schema import FACT_PUMP

CLOCK_STEP = timedelta(minutes=1)

# Source CSV headers.
CSV_COLUMNS = {
    "pump_id": CsvColumn("Pump_ID", parse_whole),
    "temperature": CsvColumn("Temperature"),
    "vibration": CsvColumn("Vibration"),
    "pressure": CsvColumn("Pressure"),
    "flow_rate": CsvColumn("Flow_Rate"),
    "rpm": CsvColumn("RPM"),
    "operational_hours": CsvColumn("Operational_Hours"),
    "maintenance_flag": CsvColumn("Maintenance_Flag"),
}


def is_valid_reading() -> Column:
    """Return whether a reading has both a pump ID and a maintenance flag."""
    return col("pump_id").isNotNull() & col("maintenance_flag").isNotNull()


def is_failing() -> Column:
    """Return whether the pump was malfunctioning, or null if unknown."""
    return to_flag("maintenance_flag")


def _validation_status() -> Column:
    return when(is_valid_reading(), ACCEPTED).otherwise(MISSING_VALUE)


def _fact_columns() -> dict[str, Column]:
    return {
        **{name: finite(name) for name in PUMP_MEASURES},
        "is_failing": is_failing(),
    }


def _unified_columns() -> dict[str, Column]:
    # The feed does not state its units, so values are not converted. Compare them only within the source.
    return {
        "temperature_celsius": col("temperature"),
        "pressure_bar": col("pressure"),
        "rpm": col("rpm"),
        "vibration": col("vibration"),
        **failure_label(col("is_failing"), "Pump_Failure"),
    }


FEED = Feed(
    name="pump_readings",
    kind=PUMP,
    fact=FACT_PUMP,
    order="line_no",
    outcome=_validation_status,
    fact_columns=_fact_columns,
    csv_columns=CSV_COLUMNS,
    unified_columns=_unified_columns,
)
